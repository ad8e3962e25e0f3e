SELECT metric, series, t, value, num_samples FROM ${resampled}
