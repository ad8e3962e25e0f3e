WITH RECURSIVE moves AS MATERIALIZED (
    SELECT par, open_time, row_number() OVER in_time AS n,
           greatest(close - lag(close) OVER in_time, 0) AS gain,
           greatest(lag(close) OVER in_time - close, 0) AS loss
    FROM ${stored_minute_candles}
    WINDOW in_time AS (PARTITION BY par ORDER BY open_time)
), smoothed AS (
    SELECT par, max(open_time) AS open_time, max(n) AS n, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY par HAVING count(*) = 14
    UNION ALL
    SELECT m.par, m.open_time, m.n, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed s JOIN moves m ON m.par = s.par AND m.n = s.n + 1
)
SELECT par, open_time, avg_gain, avg_loss, 100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)) AS rsi FROM smoothed
