WITH samples AS (SELECT * FROM ${clean_samples} WHERE us <= epoch_us(now())),
panels (dashboard, panel_id, metrics, label, wanted, unwanted) AS (VALUES
    ('market', 1, 'market_precio_actual', 'par', 'KORUSDX', NULL),
    ('market', 2, 'market_precio_actual', 'par', 'VELUSDX', NULL),
    ('market', 3, 'market_precio_actual', 'par', 'KORUSDX|VELUSDX', NULL),
    ('market', 4, 'spark_sma20', 'par', 'KORUSDX|VELUSDX', NULL),
    ('market', 5, 'spark_rsi', 'par', 'KORUSDX|VELUSDX', NULL),
    ('market', 6, 'spark_pump_dump_alertas_total', '', '', NULL),
    ('market', 7, 'producer_mensajes_total', '', '', NULL),
    ('market', 8, 'market_volumen_24h', '', '', NULL),
    ('market', 9, 'producer_kafka_latency_seconds_bucket', '', '', NULL),
    ('infra', 1, 'container_cpu_usage_seconds_total', 'image', '(?s).+', NULL),
    ('infra', 2, 'container_memory_usage_bytes', 'image', '(?s).+', NULL),
    ('infra', 3, 'node_cpu_seconds_total', 'mode', 'idle', NULL),
    ('infra', 4, 'node_memory_MemAvailable_bytes', '', '', NULL),
    ('infra', 5, 'node_filesystem_(avail|size)_bytes', 'mountpoint', '/', NULL),
    ('infra', 6, 'node_network_(receive|transmit)_bytes_total', 'device', '(?s).*', '(?s)lo|docker.*'),
    ('infra', 7, 'spark_microbatches_total', '', '', NULL),
    ('infra', 8, 'spark_batch_duration_seconds_bucket', '', '', NULL),
    ('infra', 9, 'producer_errores_ws_total', '', '', NULL)
), clock AS (SELECT max(us) AS end_us FROM samples)
SELECT dashboard, panel_id, make_timestamp(end_us) AS range_end,
       count(us) FILTER (end_us - us <= if(dashboard = 'market', 1800, 3600) * 1000000::BIGINT) AS num_samples,
       make_timestamp(max(us)) AS as_of, coalesce(end_us - max(us) > 300000000, true) AS stale
FROM panels CROSS JOIN clock LEFT JOIN samples
    ON regexp_full_match(metric, metrics) AND regexp_full_match(coalesce(labels[label], ''), wanted)
    AND NOT coalesce(regexp_full_match(labels[label], unwanted), false)
GROUP BY dashboard, panel_id, end_us
