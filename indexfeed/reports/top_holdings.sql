WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY index_code, snapshot_date ORDER BY weight_pct DESC, symbol)::INT AS weight_rank,
           dense_rank() OVER (PARTITION BY index_code ORDER BY snapshot_date) AS snapshot_no
    FROM {positions}
)
SELECT r.index_code, r.snapshot_date, r.weight_rank, r.symbol, r.weight_pct, p.weight_rank AS prev_rank
FROM ranked r
LEFT JOIN ranked p ON p.index_code = r.index_code AND p.symbol = r.symbol AND p.snapshot_no = r.snapshot_no - 1
WHERE r.weight_rank <= 10
