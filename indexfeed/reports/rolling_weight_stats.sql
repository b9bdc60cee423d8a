SELECT index_code, symbol, snapshot_date, weight_pct, count(*) OVER period::INT AS day_count,
       avg(weight_pct) OVER period AS mean_weight, min(weight_pct) OVER period AS min_weight,
       max(weight_pct) OVER period AS max_weight, stddev_samp(weight_pct) OVER period AS stddev_weight
FROM {positions}
WINDOW period AS (PARTITION BY index_code, symbol ORDER BY snapshot_date RANGE INTERVAL 29 DAYS PRECEDING)
