SELECT index_code, symbol, count(*) AS obs_count, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       max(gap_days) AS max_gap_days, try_cast(sum(quantity) AS BIGINT) AS quantity_sum,
       max(quantity) AS quantity_max, min(quantity) AS quantity_min
FROM {refine_history}
GROUP BY index_code, symbol
