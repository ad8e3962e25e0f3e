WITH counters AS (SELECT *, 300 AS range_s FROM ${clean_samples} WHERE metric = 'spark_pump_dump_alertas_total'),
breaches AS (SELECT *, increase AS level FROM ${counter_growth} WHERE increase > 0)
SELECT series, coalesce(labels['par'], '') AS par, coalesce(labels['tipo'], '') AS tipo, active_since, last_at,
       peak AS max_increase, 'warning' AS severity, 'Pump o Dump detectado en ' || par AS summary
FROM ${breach_runs}
