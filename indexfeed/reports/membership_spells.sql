WITH islands AS (
    SELECT *, max(snapshot_date) OVER (PARTITION BY index_code) AS latest_date,
           dense_rank() OVER (PARTITION BY index_code ORDER BY snapshot_date)
             - row_number() OVER (PARTITION BY index_code, symbol ORDER BY snapshot_date) AS island
    FROM {positions}
)
SELECT index_code, symbol, row_number() OVER (PARTITION BY index_code, symbol ORDER BY island)::INT AS spell_no,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*)::INT AS snapshot_count,
       arg_min(weight_pct, snapshot_date) AS entry_weight_pct, arg_max(weight_pct, snapshot_date) AS last_weight_pct,
       max(snapshot_date) = max(latest_date) AS ongoing
FROM islands
GROUP BY index_code, symbol, island
