WITH own AS (SELECT * FROM ${resampled} WHERE labels['container_label_com_docker_compose_project'] = 'marketdata'),
breaches AS (
    SELECT series, used.labels, t, used.value / allowed.value AS level
    FROM own used JOIN own allowed USING (series, t)
    WHERE used.metric = 'container_memory_usage_bytes' AND allowed.metric = 'container_spec_memory_limit_bytes'
      AND allowed.value > 0 AND used.value / allowed.value > 0.9
)
SELECT series, active_since, active_since + INTERVAL 3 MINUTE AS fired_at, last_at, peak AS max_ratio,
       'warning' AS severity, concat('Memoria alta en contenedor ', labels['name']) AS summary
FROM ${breach_runs}
WHERE fired_at <= last_at
