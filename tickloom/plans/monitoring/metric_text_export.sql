SELECT metric, series, epoch_ms(epoch_us(ts) // 1000) AS ts, value FROM ${metric_latest}
