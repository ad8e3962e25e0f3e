WITH changes AS ${minute_returns}
SELECT a.par AS par_a, b.par AS par_b, count(*) AS num_minutes,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.open_time = b.open_time AND a.par < b.par
GROUP BY a.par, b.par
HAVING count(*) >= 14
