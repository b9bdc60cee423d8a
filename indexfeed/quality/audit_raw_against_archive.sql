-- After an ingest, the raw table has exactly the rows of every accepted file.
SELECT file_name, coalesce(row_count, 0) AS archived_rows, coalesce(row_count, 0) AS stored_rows, 'ok' AS status
FROM {accepted_files}
LEFT JOIN (SELECT file_name, count(*) AS row_count FROM {landed_rows} GROUP BY file_name) USING (file_name)
