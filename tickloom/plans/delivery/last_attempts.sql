-- Each micro-batch as described by its latest attempt.
SELECT *, count(*) OVER batch AS attempts, CASE WHEN input_rows > 0 THEN duration_s END AS timed_s
FROM (SELECT DISTINCT * FROM batch_log)
WINDOW batch AS (PARTITION BY site_id, query_name, batch_id)
QUALIFY started_at = max(started_at) OVER batch
