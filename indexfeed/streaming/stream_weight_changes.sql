SELECT index_code, symbol, snapshot_date, weight_pct, prev_date, prev_weight_pct,
       weight_pct - prev_weight_pct AS weight_change, (snapshot_date - prev_date)::INT AS gap_days
FROM {position_steps}
