WITH keyed AS (
    SELECT * REPLACE (coalesce(cerrada, false) AS cerrada, epoch_ms("timestamp")::DATE AS fecha)
    FROM kline_history
    WHERE par <> '' AND intervalo IS NOT NULL AND open_time IS NOT NULL
)
SELECT * FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY par, intervalo, open_time
    ORDER BY cerrada DESC, "timestamp" DESC, ts_iso DESC, close DESC, volumen DESC, open DESC,
             high DESC, low DESC, num_trades DESC, tipo DESC, close_time DESC) = 1
