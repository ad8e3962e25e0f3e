SELECT c.partition_id, c.log_offset, c.par, c.open_time, count(t.precio) AS num_ticks,
       min(t.precio) AS tick_low, max(t.precio) AS tick_high,
       count(*) FILTER (t.precio < c.low OR t.precio > c.high) AS ticks_outside
FROM ${topic_candles} c
LEFT JOIN ${topic_ticks} t
    ON t.par = c.par AND t."timestamp" >= c.open_time AND t."timestamp" < c.open_time + 60000
WHERE c.cerrada AND c.open_time IS NOT NULL AND c."timestamp" IS NOT NULL
GROUP BY ALL
