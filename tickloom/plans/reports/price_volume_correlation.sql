SELECT par, fecha,
       CASE WHEN count(DISTINCT precio) FILTER (volumen IS NOT NULL) > 1
             AND count(DISTINCT volumen) FILTER (precio IS NOT NULL) > 1
            THEN corr(precio, volumen) END AS correlacion_precio_volumen
FROM ticker_history
GROUP BY par, fecha
