WITH numbered AS (
    SELECT *, count(*) FILTER (NOT breach) OVER (PARTITION BY site_id, group_name ORDER BY polled_at) AS run
    FROM ${consumer_lag}
), breaching AS (
    SELECT *, min(polled_at) OVER (PARTITION BY site_id, group_name, run) AS active_since FROM numbered WHERE breach
)
SELECT site_id, group_name, active_since,
       min(polled_at) FILTER (polled_at >= active_since + INTERVAL 2 MINUTE) AS fired_at,
       max(polled_at) AS last_at, max(lag) AS max_lag, 'critical' AS severity
FROM breaching
GROUP BY site_id, group_name, active_since
HAVING fired_at IS NOT NULL
