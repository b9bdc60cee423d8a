-- The refined table, with each row's place in its series.
SELECT index_code, symbol, name, share_class, quantity, weight_pct, snapshot_date,
       lag(weight_pct) OVER in_order AS prev_weight_pct,
       lag(snapshot_date) OVER in_order AS prev_date,
       weight_pct - prev_weight_pct AS weight_change,
       (snapshot_date - prev_date)::INT AS gap_days,
       count(*) OVER series AS obs_count,
       try_cast(sum(quantity) OVER series AS BIGINT) AS quantity_sum,
       max(quantity) OVER series AS quantity_max,
       min(quantity) OVER series AS quantity_min,
       row_number() OVER in_order AS place
FROM {observations}
WINDOW series AS (PARTITION BY index_code, symbol),
       in_order AS (PARTITION BY index_code, symbol
                    ORDER BY snapshot_date NULLS FIRST, loaded_at, weight_pct NULLS FIRST, quantity NULLS FIRST,
                             name NULLS FIRST, share_class NULLS FIRST)
