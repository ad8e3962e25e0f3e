WITH candles AS (SELECT * FROM kline_history)
SELECT * EXCLUDE (rs), CASE WHEN rsi >= 70 THEN 'red' WHEN rsi >= 30 THEN 'yellow' ELSE 'blue' END AS band
FROM ${sliding_strength}
