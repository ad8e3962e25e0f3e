SELECT par, "timestamp", epoch_ms("timestamp")::DATE AS fecha, partition_id, log_offset, precio, cambio_pct
FROM ${topic_ticks}
WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY par, "timestamp" ORDER BY appended_at, partition_id, log_offset) = 1
