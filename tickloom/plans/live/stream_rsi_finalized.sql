WITH candles AS (
    SELECT * FROM ${topic_candles} JOIN kline_topic USING (partition_id, log_offset)
    WHERE cerrada AND epoch_us(appended_at) - "timestamp" * 1000 <= 60000000
)
SELECT * FROM ${sliding_strength}
WHERE window_start + INTERVAL 14 MINUTE <= (SELECT epoch_ms(max("timestamp") - 60000) FROM candles)
