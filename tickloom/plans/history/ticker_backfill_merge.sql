WITH merged AS (
    SELECT nullif(par, '') AS par, fecha, precio, false AS is_new FROM ticker_history
    UNION ALL
    SELECT par, fecha, precio, true FROM ${stream_tick_dedup} ANTI JOIN ticker_history USING (par, "timestamp")
)
SELECT par, fecha, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS inserted,
       count(*) AS rows_after, avg(precio) AS precio_medio
FROM merged
GROUP BY ALL
