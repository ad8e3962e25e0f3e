SELECT frame_id, outcome,
       CASE WHEN outcome = 'sent' THEN 'market.' || tipo END AS topic,
       CASE WHEN outcome = 'sent' THEN par END AS msg_key,
       CASE WHEN outcome = 'sent' THEN "timestamp" END AS "timestamp",
       CASE WHEN outcome = 'sent' THEN coalesce(TRY_CAST(
           json_extract_string(event, if(tipo = 'ticker', '$.c', '$.k.c')) AS DOUBLE), 0) END AS price
FROM ${frame_events}
