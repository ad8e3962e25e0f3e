WITH candles AS (SELECT * FROM ${topic_candles} WHERE "timestamp" IS NOT NULL)
SELECT par, open_time, close, avg(close) OVER last_20 AS sma_20, count(*) OVER last_20 AS num_candles
FROM ${final_minute_candles}
WINDOW last_20 AS (PARTITION BY par ORDER BY open_time ROWS 19 PRECEDING)
