SELECT topic, le, count(*) FILTER (latency_s <= le::DOUBLE) AS n, count(*) AS total_count,
       sum(latency_s) AS total_seconds
FROM (SELECT *, unnest(['0.001', '0.005', '0.01', '0.05', '0.1', '0.5', '1.0', '+Inf']) AS le FROM send_log)
WHERE send_error IS NULL AND isfinite(latency_s)
GROUP BY topic, le
