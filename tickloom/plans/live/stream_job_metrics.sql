SELECT par,
       first(precio ORDER BY "timestamp" DESC, partition_id DESC, log_offset DESC)
           FILTER (precio IS NOT NULL) AS precio_actual,
       count(*) AS registros,
       count(*) FILTER (cambio_pct > 3) AS alertas_pump,
       count(*) FILTER (cambio_pct < -3) AS alertas_dump
FROM ${topic_ticks}
GROUP BY par
