WITH counters AS (SELECT *, 60 AS range_s FROM ${clean_samples} WHERE metric = 'spark_pump_dump_alertas_total')
SELECT series, concat(labels['par'], ' - ', labels['tipo']) AS legend, t, increase FROM ${counter_growth}
