SELECT coalesce(pair, '') AS par, fecha, count(*) AS num_ticks, count(DISTINCT tick_second) AS seconds_covered
FROM (SELECT par AS pair, epoch_ms("timestamp")::DATE AS fecha, "timestamp" // 1000 AS tick_second
      FROM ticker_history WHERE par <> '' AND "timestamp" IS NOT NULL)
GROUP BY GROUPING SETS ((pair, fecha), (fecha))
