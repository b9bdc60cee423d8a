-- The trusted observation of each index, ticker and day.
SELECT index_code, symbol, snapshot_date, weight_pct, quantity, share_class, loaded_at
FROM {observations}
WHERE snapshot_date IS NOT NULL AND weight_pct IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY index_code, symbol, snapshot_date
    ORDER BY loaded_at DESC, weight_pct DESC, quantity DESC NULLS LAST, share_class DESC NULLS LAST) = 1
