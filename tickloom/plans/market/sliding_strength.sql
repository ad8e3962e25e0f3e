-- The 14-minute strength index of the relation "candles".
WITH placed AS (
    SELECT *, epoch_ms("timestamp" // 60000 * 60000 - 60000 * unnest(range(14))) AS window_start
    FROM candles
    WHERE cerrada AND par IS NOT NULL AND "timestamp" IS NOT NULL
), means AS (
    SELECT par, window_start, avg(greatest(close - open, 0)) AS avg_ganancia,
           avg(greatest(open - close, 0)) AS avg_perdida, avg(close) AS precio_medio
    FROM placed
    GROUP BY ALL
)
SELECT *, avg_ganancia / (avg_perdida + 1e-10) AS rs, 100 - 100 / (1 + rs) AS rsi,
       rsi > 70 AS sobrecompra, rsi < 30 AS sobreventa
FROM means
