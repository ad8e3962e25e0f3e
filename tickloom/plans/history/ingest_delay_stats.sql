WITH delays AS (
    SELECT par, epoch_ms("timestamp")::DATE AS fecha,
           epoch_us(try_strptime(ts_iso[:-7], ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])) // 1000
               - "timestamp" AS delay
    FROM ticker_history
    WHERE par IS NOT NULL AND regexp_full_match(ts_iso, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00')
)
SELECT par, fecha, count(*) AS num_ticks,
       list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS p50_ms,
       list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT] AS p95_ms,
       max(delay) AS max_ms, count(*) FILTER (delay > 60000) AS late_ticks,
       count(*) FILTER (delay < 0) AS early_ticks
FROM delays
WHERE delay IS NOT NULL
GROUP BY par, fecha
