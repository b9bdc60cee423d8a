WITH sizes AS (SELECT file_name, count(*) AS row_count FROM {landed_rows} GROUP BY file_name),
before_stop AS (
    SELECT file_id, file_name FROM landing_files
    WHERE folder IS NULL AND landed_at < TIMESTAMPTZ '2024-06-15 00:00:00+00'
)
SELECT file_name, file_id, coalesce(row_count, 0) AS row_count,
       CASE WHEN file_id IN (SELECT file_id FROM before_stop) THEN 'kept'
            WHEN file_name IN (SELECT file_name FROM before_stop) THEN 'replaced'
            ELSE 'added' END AS action
FROM {accepted_files} LEFT JOIN sizes USING (file_name)
