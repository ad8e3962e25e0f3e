WITH aged AS (SELECT metric, epoch_us(ts) AS us, max(epoch_us(ts)) OVER () - epoch_us(ts) AS age FROM metric_samples)
SELECT metric, make_timestamp(us)::DATE AS fecha, count(*) FILTER (age <= 360 * 3600000000) AS kept,
       count(*) FILTER (age > 360 * 3600000000) AS removed
FROM aged
GROUP BY ALL
