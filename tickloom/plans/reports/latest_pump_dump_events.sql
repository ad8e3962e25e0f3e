SELECT par, ts_iso, precio, cambio_pct, if(cambio_pct > 0, 'PUMP', 'DUMP') AS evento
FROM ticker_history
WHERE abs(cambio_pct) > 3
ORDER BY "timestamp" DESC NULLS LAST, par NULLS FIRST, ts_iso NULLS FIRST, precio NULLS FIRST, cambio_pct
LIMIT 50
