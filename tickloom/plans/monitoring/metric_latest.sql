SELECT metric, series, make_timestamp(us) AS ts, value, max(us) OVER () - us > 300000000 AS stale,
       CASE WHEN metric = 'producer_errores_ws_total' THEN if(value >= 1, 'red', 'green') END AS band
FROM ${clean_samples}
QUALIFY us = max(us) OVER (PARTITION BY metric, series)
