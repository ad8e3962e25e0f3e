SELECT 'daily_price_stats' AS report, count(*) AS num_rows FROM ${daily_price_stats}
UNION ALL SELECT 'hourly_change', count(*) FROM ${hourly_change}
UNION ALL SELECT 'latest_pump_dump_events', count(*) FROM ${latest_pump_dump_events}
UNION ALL SELECT 'daily_volume', count(*) FROM ${daily_volume}
UNION ALL SELECT 'price_volume_correlation', count(*) FROM ${price_volume_correlation}
UNION ALL SELECT 'busiest_candles', count(*) FROM ${busiest_candles}
UNION ALL SELECT 'candle_sma20', count(*) FROM ${candle_sma20}
