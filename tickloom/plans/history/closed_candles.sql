SELECT par, intervalo, open_time, open, high, low, close, volumen, num_trades, "timestamp",
       count(*) OVER candle AS versions, count(DISTINCT close) OVER candle > 1 AS corrected
FROM kline_history
WHERE cerrada AND par IS NOT NULL AND intervalo IS NOT NULL AND open_time IS NOT NULL
WINDOW candle AS (PARTITION BY par, intervalo, open_time)
QUALIFY row_number() OVER (
    candle ORDER BY "timestamp" DESC, ts_iso DESC, close DESC, volumen DESC,
                    open DESC, high DESC, low DESC, num_trades DESC) = 1
