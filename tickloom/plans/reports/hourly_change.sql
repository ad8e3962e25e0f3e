SELECT par, fecha, hour(epoch_ms("timestamp"))::INTEGER AS hora, avg(cambio_pct) AS cambio_pct_medio,
       max(abs(cambio_pct)) AS max_variacion_abs
FROM ticker_history
GROUP BY ALL
