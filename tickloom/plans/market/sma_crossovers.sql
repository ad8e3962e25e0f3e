WITH sided AS (
    SELECT par, open_time, close, sma_20,
           CASE WHEN close > sma_20 * (1 + 1e-9) THEN 'up' WHEN close < sma_20 * (1 - 1e-9) THEN 'down' END
               AS direction
    FROM ${averaged_candles}
    WHERE num_candles = 20
)
SELECT * FROM sided
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY par ORDER BY open_time)
