-- The latest sample of each series in every 15-second step.
SELECT metric, series, make_timestamp((us + 14999999) // 15000000 * 15000000) AS t,
       arg_max(value, us) AS value, count(*) AS num_samples, any_value(labels) AS labels
FROM ${clean_samples}
GROUP BY metric, series, t
