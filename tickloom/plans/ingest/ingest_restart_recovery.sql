SELECT partition_id, count(*) FILTER (par <> '') AS "stored", count(*) FILTER (coalesce(par, '') = '') AS rejected,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM ${topic_messages}
WHERE dataset = 'ticker'
GROUP BY ALL
