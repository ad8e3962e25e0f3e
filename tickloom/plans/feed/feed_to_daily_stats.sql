SELECT par, epoch_ms("timestamp")::DATE AS fecha, min(precio) AS precio_min, max(precio) AS precio_max,
       avg(precio) AS precio_medio, stddev_pop(precio) AS volatilidad, count(*) AS num_ticks,
       count(*) FILTER (abs(cambio_pct) > 3) AS num_alerts
FROM ${normalize_ticker_frames}
GROUP BY ALL
