SELECT DISTINCT index_code, symbol, snapshot_date, count(*) OVER so_far AS obs_count,
       try_cast(sum(quantity) OVER so_far AS BIGINT) AS quantity_sum,
       max(quantity) OVER so_far AS quantity_max, min(quantity) OVER so_far AS quantity_min
FROM {observations}
WHERE snapshot_date IS NOT NULL
WINDOW so_far AS (PARTITION BY index_code, symbol ORDER BY snapshot_date)
