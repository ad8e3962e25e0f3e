WITH RECURSIVE changes AS MATERIALIZED ${minute_returns}, links AS MATERIALIZED (
    SELECT a.fecha, a.par AS par_a, b.par AS par_b
    FROM changes a JOIN changes b ON a.open_time = b.open_time AND a.par <> b.par
    GROUP BY a.fecha, a.par, b.par
    HAVING count(*) >= 14 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
       AND round(corr(a.change, b.change), 6) >= 0.7
), reached AS (
    SELECT fecha, par, par AS other FROM changes
    UNION
    SELECT r.fecha, r.par, l.par_b FROM reached r JOIN links l ON l.fecha = r.fecha AND l.par_a = r.other
)
SELECT fecha, par, min(other) AS group_par, count(*) AS group_size FROM reached GROUP BY fecha, par
