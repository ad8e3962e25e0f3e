WITH ticks AS (SELECT * FROM ticker_history)
SELECT par, "timestamp", precio, cambio_pct, tipo, message FROM ${alert_lines}
