WITH ticks AS (SELECT * FROM ${topic_ticks} WHERE epoch_us(appended_at) - "timestamp" * 1000 <= 60000000)
SELECT par, window_start, window_end, sma_5m, num_ticks
FROM ${sliding_average}
WHERE window_end <= (SELECT epoch_ms(max("timestamp") - 60000) FROM ticks)
