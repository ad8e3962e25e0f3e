WITH versions AS (
    SELECT * REPLACE (coalesce(cerrada, false) AS cerrada)
    FROM (SELECT * FROM kline_history UNION ALL BY NAME SELECT * FROM ${topic_candles})
    WHERE par <> '' AND intervalo IS NOT NULL AND open_time IS NOT NULL
)
SELECT par, intervalo, open_time, open, high, low, close, volumen, num_trades, "timestamp", cerrada
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY par, intervalo, open_time
    ORDER BY cerrada DESC, "timestamp" DESC, ts_iso DESC, close DESC, volumen DESC,
             open DESC, high DESC, low DESC, num_trades DESC) = 1
