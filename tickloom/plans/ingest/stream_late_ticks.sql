WITH marked AS (
    SELECT partition_id, log_offset, par, "timestamp",
           max("timestamp") OVER (PARTITION BY partition_id ORDER BY log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM ${topic_ticks}
    WHERE "timestamp" IS NOT NULL
)
SELECT *, high_mark - "timestamp" AS behind_ms FROM marked WHERE behind_ms > 60000
