-- One finite value per metric, series and instant ("us", in epoch microseconds): the greatest.
WITH named AS (
    SELECT *, coalesce(array_to_string(
        [e.key || '=' || e.value FOR e IN list_sort(map_entries(labels)) IF e.value <> ''], ','), '') AS series
    FROM metric_samples
    WHERE isfinite(value)
)
SELECT metric, series, epoch_us(ts) AS us, max(value) AS value, any_value(labels) AS labels
FROM named
GROUP BY metric, series, us
