SELECT par, if(cambio_pct > 0, 'pump', 'dump') AS tipo, date_trunc('minute', epoch_ms("timestamp")) AS window_start,
       count(*) AS num_alerts, max(abs(cambio_pct)) AS max_variacion_abs
FROM ${topic_ticks}
WHERE "timestamp" IS NOT NULL AND abs(cambio_pct) > 3
GROUP BY 1, 2, 3
