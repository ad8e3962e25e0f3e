WITH candles AS ${topic_candles}
SELECT * FROM ${sliding_strength}
