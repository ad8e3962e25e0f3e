-- The candle topic's messages that have a pair. A quoted number keeps its quotes and so casts to null.
SELECT partition_id, log_offset, message ->> '$.tipo' AS tipo, par, message ->> '$.intervalo' AS intervalo,
       TRY_CAST((message -> '$.open_time')::VARCHAR AS BIGINT) AS open_time,
       TRY_CAST((message -> '$.close_time')::VARCHAR AS BIGINT) AS close_time,
       TRY_CAST((message -> '$.open')::VARCHAR AS DOUBLE) AS open,
       TRY_CAST((message -> '$.high')::VARCHAR AS DOUBLE) AS high,
       TRY_CAST((message -> '$.low')::VARCHAR AS DOUBLE) AS low,
       TRY_CAST((message -> '$.close')::VARCHAR AS DOUBLE) AS close,
       TRY_CAST((message -> '$.volumen')::VARCHAR AS DOUBLE) AS volumen,
       TRY_CAST((message -> '$.cerrada')::VARCHAR AS BOOLEAN) AS cerrada,
       TRY_CAST((message -> '$.num_trades')::VARCHAR AS BIGINT) AS num_trades,
       "timestamp", message ->> '$.ts_iso' AS ts_iso
FROM ${topic_messages}
WHERE dataset = 'kline' AND par <> ''
