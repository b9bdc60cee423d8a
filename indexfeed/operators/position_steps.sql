-- Each position with the latest earlier position of its series.
SELECT *, lag(snapshot_date) OVER series AS prev_date, lag(weight_pct) OVER series AS prev_weight_pct,
       lag(quantity) OVER series AS prev_quantity
FROM {positions}
WINDOW series AS (PARTITION BY index_code, symbol ORDER BY snapshot_date)
