SELECT series, coalesce(labels['topic'], '') AS topic, coalesce(labels['par'], '') AS par, active_since,
       active_since + INTERVAL 2 MINUTE AS fired_at, last_at, 'critical' AS severity
FROM ${silent_runs}
WHERE fired_at <= last_at
