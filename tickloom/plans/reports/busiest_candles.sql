SELECT par, fecha, strftime(epoch_ms(open_time), '%Y-%m-%d %H:%M:%S') AS apertura,
       open, high, low, close, volumen, num_trades
FROM kline_history
WHERE cerrada
ORDER BY num_trades DESC NULLS LAST, par NULLS FIRST, open_time NULLS FIRST, fecha NULLS FIRST,
         open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volumen NULLS FIRST
LIMIT 20
