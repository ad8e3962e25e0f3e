SELECT * EXCLUDE (partition_id, log_offset), epoch_ms("timestamp")::DATE AS fecha
FROM ${topic_candles}
