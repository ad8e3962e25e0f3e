WITH seen AS (
    SELECT par, open_time // 60000 AS m, coalesce(bool_or(cerrada), false) AS covered
    FROM kline_history
    WHERE intervalo = '1m' AND par IS NOT NULL AND open_time IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT par, m + 1 AS start_m, lead(m) OVER (PARTITION BY par ORDER BY m) AS end_m FROM seen WHERE covered
)
SELECT par, epoch_ms(start_m * 60000) AS gap_start, epoch_ms(end_m * 60000) AS gap_end,
       end_m - start_m AS missing_minutes,
       (SELECT count(*) FROM seen WHERE seen.par = gaps.par AND m >= start_m AND m < end_m) AS open_only_minutes
FROM gaps
WHERE end_m > start_m
