SELECT par, fecha, min(precio) AS precio_min, max(precio) AS precio_max, avg(precio) AS precio_medio,
       stddev_pop(precio) AS volatilidad, count(*) AS num_ticks
FROM ticker_history
GROUP BY ALL
