WITH seen AS (
    SELECT DISTINCT par, "timestamp" AS last_seen_ms FROM ${topic_ticks} WHERE "timestamp" IS NOT NULL
), gaps AS (
    SELECT *, lead(last_seen_ms) OVER (PARTITION BY par ORDER BY last_seen_ms) AS resumed_ms,
           max(last_seen_ms) OVER () AS newest
    FROM seen
)
SELECT par, last_seen_ms, resumed_ms, coalesce(resumed_ms, newest) - last_seen_ms AS silent_ms
FROM gaps
WHERE silent_ms > 120000
