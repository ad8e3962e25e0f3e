SELECT par, fecha, strftime(epoch_ms(open_time), '%Y-%m-%d %H:%M:%S') AS tiempo, close,
       avg(close) OVER last_20 AS sma_20
FROM kline_history
WHERE cerrada
WINDOW last_20 AS (
    PARTITION BY par
    ORDER BY open_time NULLS FIRST, "timestamp" NULLS FIRST, close NULLS FIRST, fecha NULLS FIRST
    ROWS 19 PRECEDING)
