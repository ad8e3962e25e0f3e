SELECT * REPLACE (epoch_ms("timestamp")::DATE AS fecha)
FROM ticker_history
WHERE par <> '' AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY par, "timestamp"
    ORDER BY ts_iso DESC, precio DESC, cambio_pct DESC, volumen DESC, volumen_q DESC,
             open DESC, high DESC, low DESC, tipo DESC) = 1
