SELECT symbol, snapshot_date, count(*) AS index_count, avg(weight_pct) AS mean_weight, max(weight_pct) AS max_weight,
       first(index_code ORDER BY weight_pct DESC, index_code) AS top_index,
       try_cast(sum(quantity) AS BIGINT) AS quantity_sum,
       count(*) - lag(count(*)) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS index_count_change
FROM {positions}
GROUP BY symbol, snapshot_date
