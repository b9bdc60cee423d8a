-- The winning deliveries with a dated .csv name, and their lines read as ISO-8859-1.
SELECT file_id, file_name, landed_at, content,
       regexp_extract(file_name, '([A-Z0-9]+)Dia_(\d\d-\d\d-\d\d)\.csv', 1) AS index_code,
       regexp_extract(file_name, '([A-Z0-9]+)Dia_(\d\d-\d\d-\d\d)\.csv', 2) AS snapshot_date,
       regexp_split_to_array(
           coalesce(array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''), ''),
           '\r?\n') AS lines
FROM {latest_deliveries}
WHERE ends_with(file_name, '.csv') AND index_code <> ''
