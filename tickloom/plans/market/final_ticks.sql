-- The latest receipt of every priced tick.
SELECT * FROM ticker_history
WHERE par IS NOT NULL AND "timestamp" IS NOT NULL AND precio > 0
QUALIFY row_number() OVER (
    PARTITION BY par, "timestamp" ORDER BY ts_iso DESC, precio DESC, cambio_pct DESC, volumen DESC) = 1
