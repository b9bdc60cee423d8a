-- The winning delivery of every name in the landing folder itself.
SELECT * FROM landing_files
WHERE folder IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
