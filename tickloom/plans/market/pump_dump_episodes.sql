WITH labelled AS (
    SELECT par, "timestamp" AS ms, cambio_pct,
           CASE WHEN cambio_pct > 3 THEN 'pump' WHEN cambio_pct < -3 THEN 'dump' ELSE 'calm' END AS tipo
    FROM ${final_ticks}
    WHERE cambio_pct IS NOT NULL
), marked AS (
    SELECT *, if(tipo = lag(tipo) OVER in_time AND ms - lag(ms) OVER in_time <= 300000, 0, 1) AS opens
    FROM labelled
    WINDOW in_time AS (PARTITION BY par ORDER BY ms)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY par ORDER BY ms) AS episode FROM marked
)
SELECT par, min(ms) AS start_ms, max(ms) AS end_ms, tipo, count(*) AS num_ticks,
       first(cambio_pct ORDER BY abs(cambio_pct) DESC) AS peak_pct,
       first(ms ORDER BY abs(cambio_pct) DESC, ms) AS peak_ms
FROM numbered
WHERE tipo <> 'calm'
GROUP BY par, episode, tipo
