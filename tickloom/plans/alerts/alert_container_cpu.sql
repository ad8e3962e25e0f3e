WITH counters AS (
    SELECT *, 60 AS range_s FROM ${clean_samples}
    WHERE metric = 'container_cpu_usage_seconds_total'
      AND labels['container_label_com_docker_compose_project'] = 'marketdata'
), breaches AS (SELECT *, rate * 100 AS level FROM ${counter_growth} WHERE round(rate * 100, 6) > 80)
SELECT series, active_since, active_since + INTERVAL 5 MINUTE AS fired_at, last_at, 'warning' AS severity,
       concat('CPU alta en contenedor ', labels['name']) AS summary
FROM ${breach_runs}
WHERE fired_at <= last_at
