WITH firsts AS (
    SELECT * FROM ${topic_candles} JOIN kline_topic USING (partition_id, log_offset)
    WHERE intervalo IS NOT NULL AND open_time IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY par, intervalo, open_time, "timestamp" ORDER BY appended_at, partition_id, log_offset) = 1
), merged AS (
    SELECT nullif(par, '') AS par, fecha, close, false AS is_new FROM kline_history
    UNION ALL
    SELECT par, epoch_ms("timestamp")::DATE, close, true
    FROM firsts ANTI JOIN kline_history USING (par, intervalo, open_time, "timestamp")
)
SELECT par, fecha, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS inserted,
       count(*) AS rows_after, avg(close) AS precio_medio
FROM merged
GROUP BY ALL
