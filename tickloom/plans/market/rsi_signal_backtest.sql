WITH RECURSIVE candles AS (
    SELECT * FROM kline_history
    WHERE cerrada AND intervalo = '1m' AND par IS NOT NULL AND open_time IS NOT NULL
      AND isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
    QUALIFY row_number() OVER (
        PARTITION BY par, open_time ORDER BY "timestamp" DESC, ts_iso DESC, close DESC, open DESC) = 1
), rated AS (
    SELECT par, open_time, close,
           CASE WHEN count(*) OVER recent >= 14 THEN round(100 - 100 / (1 + avg(greatest(close - open, 0)) OVER recent
               / (avg(greatest(open - close, 0)) OVER recent + 1e-10)), 6) END AS rsi
    FROM candles WINDOW recent AS (PARTITION BY par ORDER BY open_time RANGE 839999 PRECEDING)
), orders (par, placed, buys) AS (
    SELECT par, min(open_time), true FROM rated WHERE rsi < 30 GROUP BY par
    UNION ALL
    SELECT par, min(open_time), NOT buys FROM orders JOIN rated USING (par)
    WHERE open_time > placed AND if(buys, rsi > 70, rsi < 30) GROUP BY par, buys
), trades AS (
    SELECT par, placed AS entry_time, max(open_time) AS exit_time, arg_min(close, open_time) AS entry_price,
           arg_max(close, open_time) AS exit_price, sold IS NULL AS still_open, min(close) AS lowest_close
    FROM (SELECT *, lead(placed) OVER (PARTITION BY par ORDER BY placed) AS sold FROM orders) JOIN rated USING (par)
    WHERE buys AND open_time BETWEEN placed AND coalesce(sold, open_time)
    GROUP BY par, placed, sold
)
SELECT *, product(exit_price / entry_price) OVER (PARTITION BY par ORDER BY entry_time) AS equity FROM trades
