SELECT index_code, symbol, snapshot_date, quantity, weight_pct, row_number() OVER by_weight::INT AS weight_rank,
       sum(weight_pct) OVER by_weight AS cumulative_pct
FROM {portfolios}
WINDOW by_weight AS (PARTITION BY index_code ORDER BY weight_pct DESC, symbol)
