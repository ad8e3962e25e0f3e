WITH placed AS (
    SELECT *, unnest(['5m', '1h', '1d']) AS period, unnest([5, 60, 1440]) * 60000 AS period_ms
    FROM ${stored_minute_candles}
)
SELECT par, period AS intervalo, placed.open_time // period_ms * period_ms AS open_time,
       first(open ORDER BY placed.open_time) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY placed.open_time) AS close, sum(volumen) AS volumen,
       sum(num_trades)::BIGINT AS num_trades, count(*) AS num_candles,
       count(*) * 60000 = period_ms AS complete
FROM placed
GROUP BY 1, 2, 3, period_ms
