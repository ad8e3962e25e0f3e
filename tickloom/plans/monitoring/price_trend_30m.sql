SELECT if(labels['par'] = 'KORUSDX', 'KOR/USDX', 'VEL/USDX') AS legend, series, make_timestamp(us) AS ts, value
FROM ${clean_samples}
WHERE metric = 'market_precio_actual' AND labels['par'] IN ('KORUSDX', 'VELUSDX')
  AND us >= (SELECT epoch_us(max(ts)) - 1800000000 FROM metric_samples)
