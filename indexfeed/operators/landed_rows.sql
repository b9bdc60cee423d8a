-- The raw rows of the accepted files.
SELECT file_id, file_name, index_code, snapshot_date, fields[1] AS code, fields[2] AS name,
       fields[3] AS share_class, fields[4] AS quantity, fields[5] AS weight, landed_at AS loaded_at
FROM {landed_lines}
