SELECT metric, series, make_timestamp(us)::DATE AS fecha, count(*) AS num_samples,
       make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts, arg_max(value, us) AS last_value
FROM ${clean_samples}
WHERE labels['job'] IS DISTINCT FROM 'containers'
   OR labels['container_label_com_docker_compose_project'] = 'marketdata'
GROUP BY ALL
