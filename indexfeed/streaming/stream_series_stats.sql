SELECT index_code, symbol, count(*) AS obs_count, try_cast(sum(quantity) AS BIGINT) AS quantity_sum,
       max(quantity) AS quantity_max, min(quantity) AS quantity_min, max(snapshot_date) AS last_date
FROM {observations}
GROUP BY ALL
