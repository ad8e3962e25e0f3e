WITH ticks AS ${final_ticks}, ends AS (
    SELECT par, window_start, arg_min(precio, "timestamp") AS first_precio,
           arg_max(precio, "timestamp") AS last_precio, count(*) AS num_ticks
    FROM ${ticks_by_window}
    GROUP BY ALL
)
SELECT par, window_start, first_precio, last_precio,
       (last_precio - first_precio) / first_precio * 100 AS change_pct,
       if(change_pct > 0, 'pump', 'dump') AS tipo, num_ticks
FROM ends
WHERE round(abs(change_pct), 6) > 3
