WITH sends AS (SELECT *, (epoch_us(sent_at) + 4999999) // 5000000 * 5000000 AS step FROM send_log),
scrapes AS (
    SELECT DISTINCT us FROM sends, range(step, epoch_us(sent_at) + 300000000, 5000000) AS times(us)
    WHERE us <= (SELECT max(step) FROM sends)
), timed AS (SELECT * FROM sends WHERE send_error IS NULL AND isfinite(latency_s)),
amounts AS (
    SELECT 'producer_mensajes_total' AS metric, topic, 'par=' || nullif(par, '') AS label, step, 1.0::DOUBLE AS amount
    FROM sends WHERE send_error IS NULL
    UNION ALL SELECT 'producer_kafka_latency_seconds_count', topic, NULL, step, 1 FROM timed
    UNION ALL SELECT 'producer_kafka_latency_seconds_sum', topic, NULL, step, latency_s FROM timed
    UNION ALL SELECT 'producer_kafka_latency_seconds_bucket', topic, 'le=' || le, step, (latency_s <= le::DOUBLE)::INT
    FROM timed, unnest(['0.001', '0.005', '0.01', '0.05', '0.1', '0.5', '1.0', '+Inf']) AS bounds(le)
), steps AS (SELECT metric, topic, label, step, sum(amount) AS amount FROM amounts GROUP BY ALL)
SELECT metric, concat_ws(',', 'instance=producer:8000,job=producer', label, 'topic=' || nullif(topic, '')) AS series,
       make_timestamp(us) AS ts, sum(amount) AS value
FROM steps JOIN scrapes ON step <= us
GROUP BY ALL
