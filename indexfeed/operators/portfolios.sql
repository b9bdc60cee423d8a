-- The positions on each index's latest date.
SELECT * FROM {positions} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY index_code)
