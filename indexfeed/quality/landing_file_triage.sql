WITH named AS (
    SELECT *, regexp_extract(file_name, '([A-Z0-9]+)Dia_(\d\d-\d\d-\d\d)\.csv', ['index_code', 'token']) AS found
    FROM landing_files
)
SELECT file_id, file_name, octet_length(content) AS length,
       CASE WHEN folder IS NOT NULL THEN 'subfolder'
            WHEN file_id NOT IN (SELECT file_id FROM {latest_deliveries}) THEN 'replaced'
            WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN found.token = '' THEN 'no_date'
            ELSE 'accepted' END AS status,
       nullif(found.index_code, '') AS index_code,
       nullif(found.token, '') AS date_token,
       try_strptime(date_token[1:6] || '20' || date_token[7:8], '%d-%m-%Y')::DATE AS snapshot_date
FROM named
