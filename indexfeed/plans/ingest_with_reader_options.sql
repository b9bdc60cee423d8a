SELECT file_name, index_code, snapshot_date,
       kept[1] AS code, kept[2] AS name, kept[3] AS share_class, kept[4] AS quantity, kept[5] AS weight
FROM (
    SELECT *, [CASE WHEN field NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN field END
               FOR field IN fields] AS kept
    FROM {landed_lines}
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
