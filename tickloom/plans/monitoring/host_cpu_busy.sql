WITH counters AS (
    SELECT *, 60 AS range_s FROM ${clean_samples} WHERE metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'
), hosts AS (
    SELECT coalesce(labels['instance'], '') AS instance, t, count(*) AS num_cpus, 100 - 100 * avg(rate) AS busy_pct
    FROM ${counter_growth}
    GROUP BY ALL
)
SELECT *, CASE WHEN round(busy_pct, 6) >= 80 THEN 'red' WHEN round(busy_pct, 6) >= 60 THEN 'yellow'
               ELSE 'green' END AS band
FROM hosts
