SELECT site_id, group_name, make_timestamp(epoch_us(p.polled_at)) AS polled_at,
       sum(greatest(0, end_offset - coalesce(committed_offset, begin_offset)))::BIGINT AS lag,
       count(*) AS num_partitions, count(*) - count(committed_offset) AS "uncommitted", lag > 1000 AS breach
FROM ${group_positions} p
GROUP BY site_id, group_name, p.polled_at
