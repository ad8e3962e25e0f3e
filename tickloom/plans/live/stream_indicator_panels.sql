WITH ticks AS (SELECT * FROM ${topic_ticks} WHERE precio IS NOT NULL AND "timestamp" IS NOT NULL),
candles AS (SELECT * FROM ${topic_candles} WHERE cerrada AND "timestamp" IS NOT NULL),
clock AS (
    SELECT make_timestamp(max(least("timestamp" * 1000, epoch_us(appended_at)))) AS now
    FROM (SELECT "timestamp", appended_at FROM ticks
          UNION ALL SELECT "timestamp", appended_at FROM candles JOIN kline_topic USING (partition_id, log_offset))
), gauges AS (
    SELECT 'spark_sma20' AS metric, par, 'SMA ' || par[:3] AS legend, window_end AS t, sma_5m AS value, NULL AS band
    FROM ${sliding_average}
    UNION ALL
    SELECT 'spark_rsi', par, 'RSI ' || par[:3], window_start + INTERVAL 14 MINUTE, rsi,
           CASE WHEN rsi >= 70 THEN 'red' WHEN rsi >= 30 THEN 'yellow' ELSE 'blue' END
    FROM ${sliding_strength}
)
SELECT gauges.* FROM gauges, clock WHERE par IN ('KORUSDX', 'VELUSDX') AND t BETWEEN now - INTERVAL 30 MINUTE AND now
