SELECT dataset, nullif(par, '') AS par, fecha, count(*) AS num_rows, max("timestamp") AS last_timestamp
FROM (SELECT 'ticker' AS dataset, par, fecha, "timestamp" FROM ticker_history
      UNION ALL
      SELECT 'kline', par, fecha, "timestamp" FROM kline_history)
GROUP BY 1, 2, 3
