WITH clocks AS (
    -- Each rule tells the time by its own metrics.
    SELECT CASE metric WHEN 'spark_pump_dump_alertas_total' THEN 'pump_dump'
                       WHEN 'producer_mensajes_total' THEN 'producer_silent'
                       WHEN 'container_cpu_usage_seconds_total' THEN 'container_cpu'
                       WHEN 'container_memory_usage_bytes' THEN 'container_memory'
                       WHEN 'container_spec_memory_limit_bytes' THEN 'container_memory' END AS rule,
           make_timestamp(max(us)) AS now
    FROM ${clean_samples} GROUP BY rule
), rules (rule, severity, hold_s, heading, subject) AS (
    VALUES ('consumer_lag', 'critical', 120, 'Lag alto en el grupo ', 'group_name'),
           ('pump_dump', 'warning', 0, 'Pump o Dump detectado en ', 'par'),
           ('producer_silent', 'critical', 120, 'Productor en silencio para ', 'par'),
           ('container_cpu', 'warning', 300, 'CPU alta en contenedor ', 'name'),
           ('container_memory', 'warning', 180, 'Memoria alta en contenedor ', 'name')
), counters AS (
    SELECT *, CASE metric WHEN 'spark_pump_dump_alertas_total' THEN 300 WHEN 'producer_mensajes_total' THEN 120
                          WHEN 'container_cpu_usage_seconds_total' THEN 60 END AS range_s
    FROM ${clean_samples} WHERE range_s IS NOT NULL
), growth AS ${counter_growth},
own AS (SELECT * FROM ${resampled} WHERE labels['container_label_com_docker_compose_project'] = 'marketdata'),
breaches AS (
    SELECT 'pump_dump' AS rule, series, labels, t, increase AS level FROM growth
    WHERE metric = 'spark_pump_dump_alertas_total' AND increase > 0
    UNION ALL
    SELECT 'producer_silent', series, labels, t, increase FROM growth
    WHERE metric = 'producer_mensajes_total' AND increase = 0
    UNION ALL
    SELECT 'container_cpu', series, labels, t, round(rate * 100, 6) FROM growth
    WHERE metric = 'container_cpu_usage_seconds_total' AND round(rate * 100, 6) > 80
      AND labels['container_label_com_docker_compose_project'] = 'marketdata'
    UNION ALL
    SELECT 'container_memory', series, used.labels, t, used.value / allowed.value
    FROM own used JOIN own allowed USING (series, t)
    WHERE used.metric = 'container_memory_usage_bytes' AND allowed.metric = 'container_spec_memory_limit_bytes'
      AND allowed.value > 0 AND used.value / allowed.value > 0.9
), numbered AS (
    SELECT *, epoch_us(t) // 15000000 - row_number() OVER (PARTITION BY rule, series ORDER BY t) AS run
    FROM breaches JOIN clocks USING (rule) WHERE t <= now
), runs AS (
    SELECT rule, series, now, any_value(labels) AS labels, min(t) AS active_since, max(t) AS last_at,
           arg_max(level, t) AS "last_value"
    FROM numbered GROUP BY rule, series, now, run
), polls AS (
    SELECT *, make_timestamp(epoch_us(polled_at)) AS t, lead(t) OVER in_order AS next_poll,
           count(*) FILTER (NOT breach) OVER in_order AS run
    FROM ${consumer_lag} WINDOW in_order AS (PARTITION BY site_id, group_name ORDER BY polled_at)
), timed AS (
    SELECT rule, series, labels, active_since, "last_value",
           CASE WHEN active_since + to_seconds(hold_s) <= last_at THEN active_since + to_seconds(hold_s) END AS fired_at,
           CASE WHEN last_at + INTERVAL 15 SECOND <= now THEN last_at + INTERVAL 15 SECOND END AS ended_at
    FROM runs JOIN rules USING (rule)
    UNION ALL
    SELECT 'consumer_lag', concat('group_name=', group_name, ',site_id=', site_id), MAP {'group_name': group_name},
           began, arg_max(lag, t), min(t) FILTER (t >= began + INTERVAL 2 MINUTE), arg_max_null(next_poll, t)
    FROM (SELECT *, min(t) OVER (PARTITION BY site_id, group_name, run) AS began FROM polls WHERE breach)
    GROUP BY site_id, group_name, began
)
SELECT rule, series, severity,
       if(ended_at IS NULL, if(fired_at IS NULL, 'pending', 'firing'),
                            if(fired_at IS NULL, 'cancelled', 'resolved')) AS state,
       active_since, fired_at, ended_at, "last_value", concat(heading, labels[subject]) AS summary
FROM timed JOIN rules USING (rule)
