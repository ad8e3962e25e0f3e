-- The last version of every closed, priced one-minute candle of the relation "candles".
SELECT * FROM candles
WHERE cerrada AND intervalo = '1m' AND par IS NOT NULL AND open_time IS NOT NULL AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY par, open_time
    ORDER BY "timestamp" DESC, ts_iso DESC, close DESC, volumen DESC,
             open DESC, high DESC, low DESC, num_trades DESC) = 1
