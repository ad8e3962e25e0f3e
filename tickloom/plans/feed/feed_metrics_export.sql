WITH last_ticks AS (
    SELECT par, precio, volumen
    FROM ${normalize_ticker_frames} JOIN feed_frames USING (frame_id)
    QUALIFY row_number() OVER (PARTITION BY par ORDER BY received_at DESC, frame_id DESC) = 1
)
SELECT 'market_precio_actual' AS metric, '' AS topic, par, precio AS value FROM last_ticks
UNION ALL
SELECT 'market_volumen_24h', '', par, volumen FROM last_ticks
UNION ALL
SELECT 'producer_errores_ws_total', '', '', count(socket_error) FROM feed_frames
UNION ALL
SELECT 'producer_mensajes_total', topic, par, count(*) FROM send_log WHERE send_error IS NULL GROUP BY topic, par
