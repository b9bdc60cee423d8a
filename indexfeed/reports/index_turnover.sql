SELECT index_code, snapshot_date, prev_date,
       sum(abs(coalesce(weight_pct, 0) - coalesce(prev_weight_pct, 0))) / 2 AS turnover_pct,
       count(*) FILTER (prev_weight_pct IS NULL) AS entry_count,
       count(*) FILTER (weight_pct IS NULL) AS exit_count,
       coalesce(sum(weight_pct) FILTER (prev_weight_pct IS NULL), 0) AS entry_weight_pct,
       coalesce(sum(prev_weight_pct) FILTER (weight_pct IS NULL), 0) AS exit_weight_pct
FROM {snapshot_steps}
GROUP BY ALL
