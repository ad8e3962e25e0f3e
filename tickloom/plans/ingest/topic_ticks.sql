-- The ticker topic's messages that have a pair. A quoted number keeps its quotes and so casts to null.
SELECT partition_id, log_offset, appended_at, message ->> '$.tipo' AS tipo, par,
       TRY_CAST((message -> '$.precio')::VARCHAR AS DOUBLE) AS precio,
       TRY_CAST((message -> '$.open')::VARCHAR AS DOUBLE) AS open,
       TRY_CAST((message -> '$.high')::VARCHAR AS DOUBLE) AS high,
       TRY_CAST((message -> '$.low')::VARCHAR AS DOUBLE) AS low,
       TRY_CAST((message -> '$.volumen')::VARCHAR AS DOUBLE) AS volumen,
       TRY_CAST((message -> '$.volumen_q')::VARCHAR AS DOUBLE) AS volumen_q,
       TRY_CAST((message -> '$.cambio_pct')::VARCHAR AS DOUBLE) AS cambio_pct,
       "timestamp", message ->> '$.ts_iso' AS ts_iso
FROM ${topic_messages}
WHERE dataset = 'ticker' AND par <> ''
