SELECT site_id, query_name, date_trunc('hour', make_timestamp(epoch_us(started_at))) AS hour_start,
       count(*) AS batches, count(*) FILTER (input_rows = 0) AS empty_batches,
       count(*) FILTER (attempts > 1) AS rerun_batches, sum(coalesce(input_rows, 0))::BIGINT AS total_rows,
       list(timed_s ORDER BY timed_s NULLS LAST)[ceil(0.95 * count(timed_s))::BIGINT] AS p95_s,
       count(*) FILTER (timed_s > if(query_name = 'kline', 30, 10)) AS overruns
FROM ${last_attempts}
GROUP BY site_id, query_name, hour_start
