WITH bodies AS (
    SELECT file_name, count(*) AS data_lines, bool_or(code = 'Quantidade Teórica Total') AS has_total
    FROM {landed_rows}
    GROUP BY file_name
)
SELECT file_name, coalesce(data_lines, 0)::INT AS data_lines, starts_with(hex(content), 'EFBBBF') AS utf8_mark,
       coalesce(rtrim(lines[2], ';') = 'Código;Ação;Tipo;Qtde. Teórica;Part. (%)', false) AS header_ok,
       nullif(replace(regexp_extract(lines[1], '\d\d/\d\d/\d\d'), '/', '-'), '') AS title_token,
       coalesce(title_token = snapshot_date, false) AS title_ok,
       coalesce(has_total, false) AS has_total
FROM {accepted_files} LEFT JOIN bodies USING (file_name)
