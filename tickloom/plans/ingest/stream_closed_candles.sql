SELECT DISTINCT * EXCLUDE (partition_id, log_offset) FROM ${topic_candles} WHERE cerrada
