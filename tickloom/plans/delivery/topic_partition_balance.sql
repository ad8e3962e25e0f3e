WITH per_key AS (
    SELECT topic, partition_id, msg_key, count(*) AS n
    FROM (SELECT * FROM ticker_topic UNION ALL BY NAME SELECT * FROM kline_topic)
    GROUP BY ALL
)
SELECT topic, partition_id, sum(n)::BIGINT AS num_records, sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS share,
       count(msg_key) AS num_keys,
       decode(first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL)) AS top_key,
       max(n) FILTER (msg_key IS NOT NULL) / sum(n) AS top_key_share
FROM per_key
GROUP BY topic, partition_id
