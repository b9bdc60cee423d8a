WITH steps AS (
    SELECT *, CASE WHEN weight_pct > prev_weight_pct THEN 'up' WHEN weight_pct < prev_weight_pct THEN 'down' END AS direction,
           row_number() OVER (PARTITION BY index_code, symbol ORDER BY snapshot_date)
             - row_number() OVER (PARTITION BY index_code, symbol, direction ORDER BY snapshot_date) AS island
    FROM {position_steps}
)
SELECT index_code, symbol, direction, count(*)::INT AS step_count, min(prev_date) AS start_date,
       max(snapshot_date) AS end_date,
       arg_max(weight_pct, snapshot_date) - arg_min(prev_weight_pct, snapshot_date) AS total_change
FROM steps
WHERE direction IS NOT NULL
GROUP BY index_code, symbol, direction, island
QUALIFY row_number() OVER (PARTITION BY index_code, symbol, direction ORDER BY step_count DESC, start_date) = 1
