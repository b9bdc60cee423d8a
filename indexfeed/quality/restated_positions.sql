WITH first_known AS (
    SELECT index_code, symbol, snapshot_date, loaded_at AS first_loaded_at, weight_pct AS first_weight_pct,
           quantity AS first_quantity
    FROM {observations}
    WHERE weight_pct IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY index_code, symbol, snapshot_date ORDER BY loaded_at, weight_pct DESC, quantity DESC NULLS LAST) = 1
)
SELECT first_known.*, loaded_at, weight_pct, quantity
FROM first_known JOIN {positions} USING (index_code, symbol, snapshot_date)
WHERE weight_pct <> first_weight_pct OR quantity IS DISTINCT FROM first_quantity
