SELECT par, epoch_ms("timestamp")::DATE AS fecha, min(precio) AS precio_min, max(precio) AS precio_max,
       avg(precio) AS precio_medio, stddev_pop(precio) AS volatilidad, count(*) AS num_ticks
FROM (SELECT par, "timestamp", precio FROM ticker_history
      UNION ALL
      SELECT par, "timestamp", precio FROM ${topic_ticks})
WHERE par <> '' AND "timestamp" IS NOT NULL
GROUP BY ALL
