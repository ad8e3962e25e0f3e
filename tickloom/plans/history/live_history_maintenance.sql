WITH cut AS (SELECT epoch_ms(epoch_us(max(appended_at)) // 1000)::DATE AS today FROM ticker_topic),
arrivals AS (
    SELECT nullif(par, '') AS par, fecha, "timestamp", ts_iso, precio, true AS is_early FROM ticker_history
    UNION ALL
    SELECT par, epoch_ms("timestamp")::DATE, "timestamp", ts_iso, precio, epoch_us(appended_at) < epoch_us(today)
    FROM ${topic_ticks}, cut
), kept AS (
    SELECT *, coalesce(is_early AND fecha = today - 1, false) AS is_compacted FROM arrivals, cut
    QUALIFY NOT is_compacted OR par IS NOT NULL AND "timestamp" IS NOT NULL
        AND row_number() OVER (PARTITION BY is_compacted, par, "timestamp" ORDER BY ts_iso DESC, precio DESC) = 1
)
SELECT par, fecha, count(*) AS num_rows, count(DISTINCT "timestamp") AS num_timestamps, avg(precio) AS precio_medio
FROM kept
GROUP BY ALL
