-- The metric points with a usable value, each with the number of its five-minute period since the epoch.
SELECT *, floor(epoch_us(ts) / 300000000)::BIGINT AS period FROM metric_points WHERE isfinite(value)
