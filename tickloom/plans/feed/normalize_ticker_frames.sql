SELECT frame_id, tipo, par,
       coalesce(TRY_CAST(event ->> '$.c' AS DOUBLE), 0) AS precio,
       coalesce(TRY_CAST(event ->> '$.o' AS DOUBLE), 0) AS open,
       coalesce(TRY_CAST(event ->> '$.h' AS DOUBLE), 0) AS high,
       coalesce(TRY_CAST(event ->> '$.l' AS DOUBLE), 0) AS low,
       coalesce(TRY_CAST(event ->> '$.v' AS DOUBLE), 0) AS volumen,
       coalesce(TRY_CAST(event ->> '$.q' AS DOUBLE), 0) AS volumen_q,
       coalesce(TRY_CAST(event ->> '$.P' AS DOUBLE), 0) AS cambio_pct,
       "timestamp", ts_iso,
       coalesce(TRY_CAST(event ->> '$.P' AS DOUBLE), (precio - open) / nullif(open, 0) * 100)
           AS cambio_pct_filled
FROM ${frame_events}
WHERE outcome = 'sent' AND tipo = 'ticker'
