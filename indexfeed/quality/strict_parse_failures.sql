WITH observations AS {observations},
failures AS (
    SELECT *, 'quantity' AS field, quantity_text AS raw_value FROM observations WHERE quantity IS NULL
    UNION ALL
    SELECT *, 'weight', weight_text FROM observations WHERE weight_pct IS NULL
    UNION ALL
    SELECT *, 'snapshot_date', date_text FROM observations WHERE snapshot_date IS NULL
)
SELECT index_code, field, raw_value, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       min(loaded_at) AS first_loaded_at
FROM failures
WHERE raw_value IS NOT NULL
GROUP BY ALL
