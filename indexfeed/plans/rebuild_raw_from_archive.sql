WITH raw_holdings AS {landed_rows}
SELECT index_code, date_text AS snapshot_date, count(DISTINCT file_name) AS file_count, count(*) AS row_count,
       count(DISTINCT symbol) AS code_count, max(quantity) AS max_quantity
FROM {typed_rows}
GROUP BY index_code, date_text
