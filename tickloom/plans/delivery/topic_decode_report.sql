SELECT dataset, partition_id,
       CASE WHEN message IS NULL THEN 'bad_json' WHEN coalesce(par, '') = '' THEN 'no_pair'
            WHEN "timestamp" IS NULL THEN 'no_timestamp' ELSE 'ok' END AS outcome,
       count(*) AS num_records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM ${topic_messages}
GROUP BY ALL
