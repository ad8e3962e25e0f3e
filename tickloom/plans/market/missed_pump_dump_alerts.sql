WITH unreported AS (
    SELECT *, (precio - open) / open * 100 AS derived
    FROM ticker_history
    WHERE par IS NOT NULL AND "timestamp" IS NOT NULL AND precio > 0 AND open > 0 AND coalesce(cambio_pct, 0) = 0
)
SELECT par, epoch_ms("timestamp")::DATE AS fecha, if(derived > 0, 'pump', 'dump') AS tipo,
       count(*) AS missed_alerts, min("timestamp") AS first_timestamp, max(abs(derived)) AS max_variacion_abs
FROM unreported
WHERE round(abs(derived), 6) > 3
GROUP BY 1, 2, 3
