SELECT symbol, index_code, snapshot_date, quantity, obs_count, quantity_sum, quantity_max, quantity_min
FROM {typed_rows} LEFT JOIN {symbol_quantity_stats} USING (symbol)
