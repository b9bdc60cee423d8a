WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {refine_history}),
declared (column_no, column_name, data_type) AS (
    VALUES (1, 'index_code', 'string'), (2, 'symbol', 'string'), (3, 'name', 'string'),
           (4, 'share_class', 'string'), (5, 'quantity', 'bigint'), (6, 'weight_pct', 'double'),
           (7, 'snapshot_date', 'date'), (8, 'prev_weight_pct', 'double'), (9, 'prev_date', 'date'),
           (10, 'weight_change', 'double'), (11, 'gap_days', 'int'), (12, 'obs_count', 'bigint'),
           (13, 'quantity_sum', 'bigint'), (14, 'quantity_max', 'bigint'), (15, 'quantity_min', 'bigint')
)
SELECT column_name, data_type, row_count, row_count - filled AS null_count, column_no
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
JOIN declared USING (column_name)
