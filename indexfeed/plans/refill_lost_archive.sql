SELECT file_name, file_id, octet_length(content) AS length, sha256(content) AS sha256,
       coalesce(row_count, 0) AS row_count, landed_at < TIMESTAMPTZ '2024-06-15 00:00:00+00' AS refilled
FROM {latest_deliveries}
LEFT JOIN (SELECT file_name, count(*) AS row_count FROM {landed_rows} GROUP BY file_name) USING (file_name)
WHERE suffix(file_name, '.csv')
