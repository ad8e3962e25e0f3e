SELECT * FROM ${feed_metrics_export}
WHERE metric LIKE 'market%' OR (metric = 'producer_errores_ws_total' AND value > 0)
UNION ALL
SELECT 'producer_mensajes_total', 'market.' || tipo, par, count(*)
FROM ${frame_events}
WHERE outcome = 'sent'
GROUP BY tipo, par
