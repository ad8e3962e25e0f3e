SELECT par, "timestamp", precio, lag(precio) OVER in_time AS prev_precio,
       "timestamp" - lag("timestamp") OVER in_time AS gap_ms,
       (precio - prev_precio) / prev_precio * 100 AS change_pct
FROM ${final_ticks}
WINDOW in_time AS (PARTITION BY par ORDER BY "timestamp")
