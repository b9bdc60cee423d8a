WITH months AS (
    SELECT index_code, symbol, date_trunc('month', snapshot_date)::DATE AS month_start, count(*)::INT AS day_count,
           arg_min(weight_pct, snapshot_date) AS first_weight, arg_max(weight_pct, snapshot_date) AS last_weight,
           max(weight_pct) AS max_weight, min(weight_pct) AS min_weight, avg(weight_pct) AS mean_weight
    FROM {positions}
    GROUP BY ALL
)
SELECT m.*, m.last_weight - p.last_weight AS month_change
FROM months m
LEFT JOIN months p
  ON p.index_code = m.index_code AND p.symbol = m.symbol AND p.month_start + INTERVAL 1 MONTH = m.month_start
