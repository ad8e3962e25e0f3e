WITH runs AS (SELECT *, active_since + INTERVAL 2 MINUTE AS due FROM ${silent_runs}), changes AS (
    SELECT series, active_since AS t, 'pending' AS state FROM runs
    UNION ALL
    SELECT series, due, 'firing' FROM runs WHERE due <= last_at
    UNION ALL
    SELECT series, last_at + INTERVAL 15 SECOND, if(due <= last_at, 'resolved', 'cancelled') FROM runs
)
SELECT * FROM changes WHERE epoch_us(t) <= (SELECT epoch_us(max(ts)) FROM metric_samples)
