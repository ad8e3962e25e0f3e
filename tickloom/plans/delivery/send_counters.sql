WITH steps AS (
    SELECT topic, par, make_timestamp(epoch_us(sent_at) // 5000000 * 5000000) AS step_start,
           count(*) - count(send_error) AS sent, count(send_error) AS failed
    FROM send_log
    GROUP BY ALL
)
SELECT *, (sum(sent) OVER (PARTITION BY topic, par ORDER BY step_start))::BIGINT AS mensajes_total FROM steps
