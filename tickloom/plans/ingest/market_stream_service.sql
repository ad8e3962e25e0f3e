SELECT dataset, par, epoch_ms("timestamp")::DATE AS fecha, count(*) AS num_rows,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM ${topic_messages}
WHERE par <> ''
GROUP BY ALL
