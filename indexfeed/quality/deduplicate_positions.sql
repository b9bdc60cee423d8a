WITH copies AS (
    SELECT index_code, symbol, snapshot_date, count(*) AS copy_count, count(DISTINCT file_name) AS file_count,
           count(DISTINCT (weight_pct, quantity)) > 1 AS conflicting
    FROM {observations}
    WHERE weight_pct IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (share_class) FROM {positions} JOIN copies USING (index_code, symbol, snapshot_date)
