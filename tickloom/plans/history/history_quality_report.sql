WITH distinct_rows AS (
    SELECT 'ticker' AS dataset, precio AS price, *, count(*) AS copies FROM ticker_history GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'kline' AS dataset, close AS price, *, count(*) AS copies FROM kline_history GROUP BY ALL
), counted AS (
    SELECT dataset, sum(copies) AS checked,
           sum(copies) FILTER (par IS NULL OR par = '') AS no_pair,
           sum(copies) FILTER ("timestamp" IS NULL OR fecha IS NULL OR fecha <> epoch_ms("timestamp")::DATE)
               AS bad_date,
           sum(copies) FILTER (price IS NULL OR price <= 0 OR open IS NULL OR open <= 0) AS bad_price,
           sum(copies) FILTER (price < low OR price > high) AS out_of_range,
           sum(copies) FILTER (volumen IS NULL OR volumen < 0) AS bad_volume,
           sum(copies - 1) AS repeated_row
    FROM (VALUES ('ticker'), ('kline')) datasets (dataset) LEFT JOIN distinct_rows USING (dataset)
    GROUP BY dataset
)
SELECT dataset, rule, coalesce(checked, 0)::BIGINT AS checked, coalesce(failed, 0)::BIGINT AS failed
FROM counted UNPIVOT INCLUDE NULLS (
    failed FOR rule IN (no_pair, bad_date, bad_price, out_of_range, bad_volume, repeated_row))
