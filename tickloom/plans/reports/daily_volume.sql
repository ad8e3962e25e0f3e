SELECT par, fecha, sum(volumen) AS volumen_total, sum(volumen_q) AS volumen_usdt_total
FROM ticker_history
GROUP BY ALL
