WITH files AS (
    SELECT index_code, date_text AS snapshot_date, file_name,
           count(*) FILTER (NOT is_total) AS holding_count,
           count(*) FILTER (is_total) AS total_rows,
           try_cast(coalesce(sum(quantity) FILTER (NOT is_total), 0) AS BIGINT) AS quantity_sum,
           coalesce(sum(weight_pct) FILTER (NOT is_total), 0) AS weight_sum,
           CASE WHEN total_rows = 1 THEN any_value(quantity) FILTER (is_total) END AS stated_quantity,
           CASE WHEN total_rows = 1 THEN any_value(weight_pct) FILTER (is_total) END AS stated_weight
    FROM (SELECT *, symbol = 'Quantidade Teórica Total' AS is_total FROM {typed_rows})
    GROUP BY index_code, date_text, file_name
)
SELECT *, CASE WHEN total_rows = 0 THEN 'no_total'
               WHEN total_rows > 1 THEN 'many_totals'
               WHEN coalesce(quantity_sum <> stated_quantity, true) THEN 'quantity_mismatch'
               WHEN coalesce(round(abs(stated_weight - weight_sum), 6) > round(0.0005::DOUBLE * holding_count, 6), true)
                   THEN 'weight_mismatch'
               ELSE 'ok' END AS status
FROM files
