SELECT file_name, line_no, CASE WHEN len(fields) < 5 THEN 'too_few' ELSE 'too_many' END AS reason,
       len(fields)::INT AS field_count, line
FROM {landed_lines}
WHERE len(fields) < 5 OR list_count(fields[6:]) > 0
