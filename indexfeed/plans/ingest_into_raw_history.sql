SELECT * EXCLUDE (file_id) FROM {landed_rows}
UNION ALL
SELECT file_name, index_code, snapshot_date, code, name, share_class, quantity, weight, loaded_at
FROM raw_holdings ANTI JOIN {accepted_files} USING (file_name)
