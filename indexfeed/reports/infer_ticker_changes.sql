WITH steps AS {snapshot_steps},
leavers AS (
    SELECT index_code, snapshot_date, prev_quantity AS quantity, any_value(symbol) AS old_code
    FROM steps WHERE weight_pct IS NULL AND prev_quantity > 0
    GROUP BY index_code, snapshot_date, prev_quantity HAVING count(*) = 1
),
entrants AS (
    SELECT index_code, snapshot_date, quantity, any_value(symbol) AS new_code
    FROM steps WHERE prev_weight_pct IS NULL
    GROUP BY index_code, snapshot_date, quantity HAVING count(*) = 1
)
SELECT old_code, new_code, min(snapshot_date) AS first_date, count(DISTINCT index_code) AS index_count,
       EXISTS (SELECT 1 FROM ticker_changes t WHERE t.old_code = l.old_code AND t.new_code = e.new_code) AS announced
FROM leavers l JOIN entrants e USING (index_code, snapshot_date, quantity)
GROUP BY old_code, new_code
