WITH minute_candles AS ${stored_minute_candles}, moves AS (
    SELECT c.par, c.open_time, (c.close - b.close) / b.close * 100 AS change_pct
    FROM minute_candles c JOIN minute_candles b ON b.par = c.par AND b.open_time = c.open_time - 300000
    WHERE round(abs(change_pct), 6) > 3
)
SELECT m.par, m.open_time, change_pct, if(change_pct > 0, 'pump', 'dump') AS tipo,
       coalesce(sum(volumen) FILTER (v.open_time > m.open_time - 300000), 0) AS volume_during,
       coalesce(sum(volumen) FILTER (v.open_time <= m.open_time - 300000), 0) AS volume_before,
       volume_during > volume_before * (1 + 1e-9) AS confirmed
FROM moves m
JOIN minute_candles v ON v.par = m.par AND v.open_time > m.open_time - 600000 AND v.open_time <= m.open_time
GROUP BY m.par, m.open_time, change_pct
