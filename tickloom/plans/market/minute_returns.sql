-- Each candle's return against its pair's candle exactly one minute earlier.
WITH minute_candles AS ${stored_minute_candles}
SELECT c.par, c.open_time, epoch_ms(c.open_time)::DATE AS fecha, c.close / p.close - 1 AS change
FROM minute_candles c JOIN minute_candles p ON p.par = c.par AND p.open_time = c.open_time - 60000
