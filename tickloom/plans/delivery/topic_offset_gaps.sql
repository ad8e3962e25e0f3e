SELECT dataset, partition_id, lag(log_offset) OVER in_log + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - first_missing AS lost, make_timestamp(epoch_us(lag(appended_at) OVER in_log)) AS before_at,
       make_timestamp(epoch_us(appended_at)) AS after_at
FROM (SELECT 'ticker' AS dataset, * FROM ticker_topic UNION ALL SELECT 'kline', * FROM kline_topic)
WINDOW in_log AS (PARTITION BY dataset, partition_id ORDER BY log_offset)
QUALIFY lost > 0
