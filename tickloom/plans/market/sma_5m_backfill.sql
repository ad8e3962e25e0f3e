WITH ticks AS (SELECT * FROM ticker_history)
SELECT * FROM ${sliding_average}
