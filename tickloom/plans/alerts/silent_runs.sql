-- The runs of steps at which a producer's message counter had stood still over two minutes.
WITH counters AS (SELECT *, 120 AS range_s FROM ${clean_samples} WHERE metric = 'producer_mensajes_total'),
breaches AS (SELECT *, increase AS level FROM ${counter_growth} WHERE increase = 0)
SELECT * FROM ${breach_runs}
