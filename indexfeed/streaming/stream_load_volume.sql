SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
       count(*) FILTER (symbol = 'Quantidade Teórica Total') AS total_rows,
       count(*) FILTER (delay > 0) AS late_rows,
       count(*) FILTER (symbol IS NULL OR snapshot_date IS NULL OR quantity IS NULL OR weight_pct IS NULL) AS unusable_rows,
       coalesce(max(delay) FILTER (delay > 0), 0)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE - snapshot_date AS delay FROM {typed_rows})
GROUP BY hour_start
