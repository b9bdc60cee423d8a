-- The non-blank lines after the first two of each accepted file, with their unquoted fields.
SELECT *, [nullif(CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
FROM (
    SELECT * EXCLUDE (content, lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM {accepted_files}
)
WHERE line_no > 2 AND trim(line, ' ') <> ''
