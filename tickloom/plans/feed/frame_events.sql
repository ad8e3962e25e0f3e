-- Every frame with a payload: its event, and the outcome that the producer gives it.
WITH parsed AS (
    SELECT frame_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM feed_frames WHERE payload IS NOT NULL
), unwrapped AS (
    SELECT *, CASE WHEN json_exists(body, '$.data') THEN json_extract(body, '$.data') ELSE body END AS event
    FROM parsed
), typed AS (
    SELECT *, upper(json_extract_string(event, '$.s')) AS par,
           CASE json_extract_string(event, '$.e')
               WHEN '24hrMiniTicker' THEN 'ticker' WHEN 'kline' THEN 'kline' END AS tipo
    FROM unwrapped
), numbers AS (
    SELECT frame_id, event,
           unnest(CASE tipo WHEN 'ticker' THEN ['$.E', '$.c', '$.o', '$.h', '$.l', '$.v', '$.q', '$.P']
                            ELSE ['$.E', '$.k.o', '$.k.h', '$.k.l', '$.k.c', '$.k.v'] END) AS path
    FROM typed
), unreadable AS (
    SELECT frame_id FROM numbers
    WHERE json_exists(event, path) AND NOT regexp_full_match(
        coalesce(json_extract_string(event, path), ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT frame_id, received_at, event, tipo, par,
       CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN tipo IS NULL THEN 'ignored'
            WHEN coalesce(par, '') = '' THEN 'no_pair'
            WHEN frame_id IN (SELECT frame_id FROM unreadable) THEN 'bad_number'
            ELSE 'sent' END AS outcome,
       coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(event, '$.E') AS DOUBLE)) AS BIGINT),
                epoch_us(received_at) // 1000) AS "timestamp",
       replace(strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || '+00:00' AS ts_iso
FROM typed
