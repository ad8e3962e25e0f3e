-- The five-minute statistics of the relation "ticks".
SELECT par, window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(precio) AS sma_5m,
       max(precio) AS max_5m, min(precio) AS min_5m, avg(volumen) AS avg_vol_5m, count(*) AS num_ticks,
       stddev_samp(precio) AS volatilidad_5m
FROM ${ticks_by_window}
GROUP BY par, window_start
