-- For every two successive snapshots of an index, each symbol of either with its values in both.
WITH positions AS {positions},
steps AS (
    SELECT index_code, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY index_code ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT index_code, snapshot_date FROM positions)
    QUALIFY prev_date IS NOT NULL
),
later AS MATERIALIZED (
    SELECT index_code, snapshot_date, prev_date, symbol, weight_pct, quantity
    FROM steps JOIN positions USING (index_code, snapshot_date)
),
earlier AS MATERIALIZED (
    SELECT s.*, symbol, weight_pct AS prev_weight_pct, quantity AS prev_quantity
    FROM steps s JOIN positions p ON p.index_code = s.index_code AND p.snapshot_date = s.prev_date
)
SELECT * FROM later FULL JOIN earlier USING (index_code, snapshot_date, prev_date, symbol)
