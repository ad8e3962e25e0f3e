WITH scrapes AS (
    SELECT DISTINCT coalesce(labels['job'], '') AS job, coalesce(labels['instance'], '') AS instance,
           epoch_us(ts) AS us
    FROM metric_samples
), paired AS (
    SELECT *, lag(us) OVER (PARTITION BY job, instance ORDER BY us) AS before_us,
           CASE job WHEN 'producer' THEN 5 WHEN 'streaming' THEN 10 ELSE 15 END * 1000000 AS interval_us
    FROM scrapes
)
SELECT job, instance, make_timestamp(before_us) AS last_scrape_at, make_timestamp(us) AS resumed_at,
       (us - before_us + interval_us // 2) // interval_us - 1 AS missed_scrapes
FROM paired
WHERE missed_scrapes >= 2
