-- Each row of "ticks" in its ten five-minute windows.
SELECT *, epoch_ms("timestamp" // 30000 * 30000 - 30000 * unnest(range(10))) AS window_start
FROM ticks
WHERE par IS NOT NULL AND "timestamp" IS NOT NULL
