SELECT site_id, group_name, topic, partition_id, count(*) AS num_polls, min(headroom) AS least_headroom,
       make_timestamp(first(epoch_us(polled_at) ORDER BY headroom, polled_at)) AS least_at,
       count(*) FILTER (headroom < 0) AS overtaken_polls
FROM (SELECT *, committed_offset - begin_offset AS headroom FROM ${group_positions})
WHERE headroom IS NOT NULL
GROUP BY ALL
