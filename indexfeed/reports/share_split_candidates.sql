WITH steps AS (
    SELECT symbol, snapshot_date, quantity / prev_quantity AS ratio,
           (round(ratio, 6) >= 1.9 OR round(ratio, 6) <= 0.55)
             AND round(weight_pct / prev_weight_pct, 6) BETWEEN 0.8 AND 1.25 AS jumps
    FROM {position_steps}
    WHERE quantity > 0 AND prev_quantity > 0 AND weight_pct > 0 AND prev_weight_pct > 0
)
SELECT symbol, snapshot_date, count(*) AS step_count, count(*) FILTER (jumps) AS jump_count,
       median(ratio) FILTER (jumps) AS median_ratio
FROM steps
GROUP BY ALL
HAVING jump_count > 0
