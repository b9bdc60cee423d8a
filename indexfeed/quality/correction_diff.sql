WITH both_versions AS (
    SELECT file_name, code, name, share_class, quantity, weight, true AS is_stored
    FROM raw_holdings SEMI JOIN {accepted_files} USING (file_name)
    UNION ALL
    SELECT file_name, code, name, share_class, quantity, weight, false
    FROM {landed_rows} SEMI JOIN raw_holdings USING (file_name)
)
SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored_count, count(*) FILTER (NOT is_stored) AS landed_count
FROM both_versions
GROUP BY ALL
HAVING stored_count <> landed_count
