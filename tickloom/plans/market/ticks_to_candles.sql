SELECT par, minute_ms AS open_time, minute_ms + 59999 AS close_time, arg_min(precio, "timestamp") AS open,
       max(precio) AS high, min(precio) AS low, arg_max(precio, "timestamp") AS close, count(*) AS num_ticks
FROM (SELECT *, "timestamp" // 60000 * 60000 AS minute_ms FROM ${final_ticks})
GROUP BY par, minute_ms
