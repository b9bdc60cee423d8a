WITH moves AS (
    SELECT *, round(weight_pct - prev_weight_pct, 6) AS weight_change, if(weight_change > 0, 'up', 'down') AS direction
    FROM {position_steps}
    WHERE weight_change <> 0
)
SELECT snapshot_date, direction,
       row_number() OVER (PARTITION BY snapshot_date, direction ORDER BY abs(weight_change) DESC, index_code, symbol)::INT AS move_rank,
       index_code, symbol, weight_pct, weight_change, (snapshot_date - prev_date)::INT AS gap_days
FROM moves
QUALIFY move_rank <= 20
