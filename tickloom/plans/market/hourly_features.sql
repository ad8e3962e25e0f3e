-- The points that market_regime_clusters groups.
SELECT par, epoch_ms("timestamp" // 3600000 * 3600000) AS hour_start,
       100 * stddev_pop(precio) / avg(precio) AS volatility_pct, avg(cambio_pct) AS mean_change
FROM ticker_history
WHERE par IS NOT NULL AND "timestamp" IS NOT NULL AND cambio_pct IS NOT NULL AND precio > 0
GROUP BY ALL
