SELECT index_code, snapshot_date, count(*) AS common_count,
       count(*) FILTER (quantity > prev_quantity) AS raised_count,
       count(*) FILTER (quantity < prev_quantity) AS lowered_count,
       (snapshot_date - lag(snapshot_date) OVER (PARTITION BY index_code ORDER BY snapshot_date))::INT AS days_since_last
FROM {snapshot_steps}
WHERE quantity IS NOT NULL AND prev_quantity IS NOT NULL
GROUP BY index_code, snapshot_date
HAVING 2 * (raised_count + lowered_count) >= common_count
