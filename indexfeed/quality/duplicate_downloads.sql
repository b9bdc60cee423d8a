SELECT file_id, file_name, first_value(file_id) OVER copies AS original_id,
       first_value(file_name) OVER copies AS original_name, octet_length(content) AS length,
       file_name = original_name AS same_name
FROM landing_files
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_id)
QUALIFY file_id <> original_id
