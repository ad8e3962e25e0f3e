SELECT * EXCLUDE (partition_id, log_offset, appended_at), epoch_ms("timestamp") AS event_time,
       event_time::DATE AS fecha, coalesce(abs(cambio_pct) > 3, false) AS alerta_pump_dump
FROM ${topic_ticks}
