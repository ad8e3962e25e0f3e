WITH ticks AS (
    SELECT *, (max("timestamp") OVER (PARTITION BY par) // 30000 + 1) * 30000 AS end_ms
    FROM ${topic_ticks} WHERE precio IS NOT NULL
), candles AS (
    SELECT *, (max("timestamp") OVER (PARTITION BY par) // 60000 + 1) * 60000 AS end_ms
    FROM ${topic_candles} WHERE cerrada
)
SELECT 'spark_sma20' AS metric, par, epoch_ms(end_ms) AS window_end, avg(precio) AS value
FROM ticks WHERE "timestamp" >= end_ms - 5 * 60000 GROUP BY par, end_ms
UNION ALL
SELECT 'spark_rsi', par, epoch_ms(end_ms),
       100 - 100 / (1 + avg(greatest(close - open, 0)) / (avg(greatest(open - close, 0)) + 1e-10))
FROM candles WHERE "timestamp" >= end_ms - 14 * 60000 GROUP BY par, end_ms
