WITH last_hour AS (
    SELECT *, make_timestamp(us) AS ts FROM ${clean_samples}
    WHERE us >= (SELECT epoch_us(max(ts)) - 3600000000 FROM metric_samples)
)
SELECT 'container_mb' AS panel, series, coalesce(labels['name'], '') AS legend, ts, value / 1048576 AS value
FROM last_hour WHERE metric = 'container_memory_usage_bytes' AND labels['image'] <> ''
UNION ALL
SELECT 'host_free_gb', series, coalesce(labels['instance'], ''), ts, value / 1073741824
FROM last_hour WHERE metric = 'node_memory_MemAvailable_bytes'
