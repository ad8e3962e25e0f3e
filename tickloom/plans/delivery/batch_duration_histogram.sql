SELECT site_id, query_name, le, count(*) FILTER (timed_s <= le::DOUBLE) AS n, count(*) AS total_count,
       sum(timed_s) AS total_seconds
FROM (SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
                        '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
      FROM ${last_attempts})
WHERE isfinite(timed_s)
GROUP BY site_id, query_name, le
