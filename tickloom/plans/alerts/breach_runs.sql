-- The runs of consecutive 15-second steps in the relation "breaches".
SELECT series, any_value(labels) AS labels, min(t) AS active_since, max(t) AS last_at, max(level) AS peak
FROM (SELECT *, epoch_us(t) // 15000000 - row_number() OVER (PARTITION BY series ORDER BY t) AS run FROM breaches)
GROUP BY series, run
