WITH counters AS (
    SELECT *, 60 AS range_s FROM ${clean_samples}
    WHERE metric = 'container_cpu_usage_seconds_total' AND labels['image'] <> ''
)
SELECT series, coalesce(labels['name'], '') AS name, t, rate * 100 AS cpu_pct FROM ${counter_growth}
