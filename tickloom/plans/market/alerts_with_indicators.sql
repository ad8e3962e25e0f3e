SELECT t.par, "timestamp", precio, cambio_pct, c.open_time AS candle_open_time, c.close AS candle_close, sma_20
FROM (SELECT * FROM ticker_history WHERE par IS NOT NULL AND "timestamp" IS NOT NULL AND abs(cambio_pct) > 3) t
ASOF LEFT JOIN ${averaged_candles} c ON c.par = t.par AND c.open_time + 60000 <= t."timestamp"
