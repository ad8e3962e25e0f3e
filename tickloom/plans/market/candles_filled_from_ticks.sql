WITH received AS ${stored_minute_candles}
SELECT par, open_time, open, high, low, close, volumen, 'feed' AS source FROM received
UNION ALL
SELECT par, open_time, open, high, low, close, NULL, 'ticks'
FROM ${ticks_to_candles} ANTI JOIN received USING (par, open_time)
