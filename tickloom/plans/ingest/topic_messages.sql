-- The records of both topics, with their message if it is a complete JSON object.
WITH records AS (
    SELECT 'ticker' AS dataset, *, try(decode(msg_value)) AS text FROM ticker_topic
    UNION ALL
    SELECT 'kline', *, try(decode(msg_value)) FROM kline_topic
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS body FROM records
)
SELECT dataset, partition_id, log_offset, appended_at,
       CASE WHEN json_type(body) = 'OBJECT' THEN body END AS message,
       json_extract_string(body, '$.par') AS par,
       TRY_CAST((body -> '$.timestamp')::VARCHAR AS BIGINT) AS "timestamp"
FROM parsed
