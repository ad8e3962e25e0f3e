SELECT frame_id, tipo, par, event ->> '$.k.i' AS intervalo,
       TRY_CAST(event ->> '$.k.t' AS BIGINT) AS open_time,
       TRY_CAST(event ->> '$.k.T' AS BIGINT) AS close_time,
       coalesce(TRY_CAST(event ->> '$.k.o' AS DOUBLE), 0) AS open,
       coalesce(TRY_CAST(event ->> '$.k.h' AS DOUBLE), 0) AS high,
       coalesce(TRY_CAST(event ->> '$.k.l' AS DOUBLE), 0) AS low,
       coalesce(TRY_CAST(event ->> '$.k.c' AS DOUBLE), 0) AS close,
       coalesce(TRY_CAST(event ->> '$.k.v' AS DOUBLE), 0) AS volumen,
       coalesce(TRY_CAST(event ->> '$.k.x' AS BOOLEAN), false) AS cerrada,
       coalesce(TRY_CAST(event ->> '$.k.n' AS BIGINT), 0) AS num_trades,
       "timestamp", ts_iso
FROM ${frame_events}
WHERE outcome = 'sent' AND tipo = 'kline'
