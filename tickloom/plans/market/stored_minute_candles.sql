WITH candles AS (SELECT * FROM kline_history)
SELECT * FROM ${final_minute_candles}
