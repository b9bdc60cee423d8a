WITH profiled AS (
    SELECT unnest(['index_code', 'code', 'name', 'share_class', 'quantity', 'weight', 'snapshot_date']) AS column_name
),
cells AS (
    UNPIVOT (SELECT index_code, code, name, share_class, quantity, weight, snapshot_date FROM raw_holdings)
    ON COLUMNS(*) INTO NAME column_name VALUE text
),
counts AS (SELECT column_name, text, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, (SELECT count(*) FROM raw_holdings) AS row_count,
       ((SELECT count(*) FROM raw_holdings) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(text) AS distinct_count, min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
       first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_count
FROM profiled LEFT JOIN counts USING (column_name)
GROUP BY column_name
