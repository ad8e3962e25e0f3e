-- The candles that price_jump_classifier scores, with the move that a plain ranking would go by.
WITH closes AS ${stored_minute_candles}
SELECT par, own.open_time,
       if(own.open_time // 86400000 = max(own.open_time // 86400000) OVER (), 'test', 'train') AS split,
       round(abs(later.close / own.close - 1), 8) > 0.03 AS label,
       abs(own.close / earlier.close - 1) AS last_move
FROM closes own
JOIN (SELECT par, open_time + 60000 AS open_time, close FROM closes) earlier USING (par, open_time)
JOIN (SELECT par, open_time - 300000 AS open_time, close FROM closes) later USING (par, open_time)
