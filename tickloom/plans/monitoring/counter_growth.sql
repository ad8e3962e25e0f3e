-- Increase and rate of the relation "counters" over the last "range_s" seconds, at every 15-second step.
WITH in_range AS (
    SELECT *, unnest(range((us + 14999999) // 15000000 * 15000000, us + range_s * 1000000 + 1, 15000000)) AS step
    FROM counters
), paired AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series, step ORDER BY us) AS previous FROM in_range
)
SELECT metric, series, any_value(labels) AS labels, make_timestamp(step) AS t,
       sum(if(value < previous, value, value - previous)) AS increase,
       increase / ((max(us) - min(us)) / 1e6) AS rate
FROM paired
GROUP BY metric, series, step
HAVING count(*) >= 2
