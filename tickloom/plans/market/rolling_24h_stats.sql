SELECT par, open_time, count(*) OVER last_day AS num_candles, max(close) OVER last_day AS max_close,
       min(close) OVER last_day AS min_close, sum(coalesce(volumen, 0)) OVER last_day AS volumen_24h,
       (close - first_value(close) OVER last_day) / first_value(close) OVER last_day * 100 AS change_pct
FROM ${stored_minute_candles}
WINDOW last_day AS (PARTITION BY par ORDER BY open_time RANGE 86399999 PRECEDING)
