SELECT par, "timestamp", precio, volumen, cambio_pct, max("timestamp") OVER () - "timestamp" AS age_ms
FROM ${final_ticks}
QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY par)
