WITH extreme AS (
    SELECT *, if(sobrecompra, 'overbought', 'oversold') AS "zone",
           epoch_ms(window_start) // 60000
               - row_number() OVER (PARTITION BY par, sobrecompra ORDER BY window_start) AS spell
    FROM ${rsi_bands}
    WHERE sobrecompra OR sobreventa
)
SELECT par, "zone", min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       count(*) AS num_windows, min(rsi) AS min_rsi, max(rsi) AS max_rsi
FROM extreme
GROUP BY par, "zone", spell
