SELECT symbol, count(*) AS obs_count, try_cast(sum(quantity) AS BIGINT) AS quantity_sum,
       max(quantity) AS quantity_max, min(quantity) AS quantity_min
FROM {typed_rows}
GROUP BY symbol
