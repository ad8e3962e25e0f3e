WITH ticks AS ${topic_ticks}
SELECT partition_id, log_offset, par, "timestamp", precio, cambio_pct, tipo, message FROM ${alert_lines}
