WITH entries AS (
    SELECT DISTINCT list_id, upper(trim(entry, ' ' || chr(9) || chr(10) || chr(13))) AS par
    FROM (SELECT list_id, unnest(string_split(pairs, ',')) AS entry FROM watchlists)
)
SELECT list_id, e.par, count(t.par) AS num_ticks, count(*) FILTER (abs(cambio_pct) > 3) AS num_alerts,
       max("timestamp") AS last_timestamp
FROM entries e LEFT JOIN ticker_history t ON upper(t.par) = e.par
WHERE e.par <> ''
GROUP BY ALL
