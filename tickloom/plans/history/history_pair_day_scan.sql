SELECT * FROM ticker_history WHERE par = 'KORUSDX' AND fecha = (SELECT max(fecha) - 1 FROM ticker_history)
