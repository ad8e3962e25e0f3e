-- The stored one-minute candles with the mean close of the last 20.
SELECT par, open_time, close, avg(close) OVER last_20 AS sma_20, count(*) OVER last_20 AS num_candles
FROM ${stored_minute_candles}
WINDOW last_20 AS (PARTITION BY par ORDER BY open_time ROWS 19 PRECEDING)
