SELECT index_code, symbol, snapshot_date, weight_pct, quantity, loaded_at,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY index_code) AS still_held
FROM {positions}
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY index_code, symbol)
