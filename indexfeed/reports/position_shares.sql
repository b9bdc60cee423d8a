-- The positive positions, each as a share of its snapshot.
SELECT *, weight_pct / sum(weight_pct) OVER (PARTITION BY index_code, snapshot_date) AS share
FROM {positions}
WHERE weight_pct > 0
