WITH counters AS (SELECT *, 60 AS range_s FROM ${clean_samples} WHERE metric = 'producer_mensajes_total')
SELECT series, coalesce(labels['topic'], '') AS topic, coalesce(labels['par'], '') AS par, t,
       rate AS messages_per_s
FROM ${counter_growth}
