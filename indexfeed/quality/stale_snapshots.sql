WITH snapshots AS (
    SELECT index_code, snapshot_date, count(*) AS position_count,
           list((symbol, weight_pct, quantity) ORDER BY symbol) AS holdings
    FROM {positions}
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(snapshot_date) OVER by_date AS prev_date,
           holdings IS NOT DISTINCT FROM lag(holdings) OVER by_date AS stale
    FROM snapshots
    WINDOW by_date AS (PARTITION BY index_code ORDER BY snapshot_date)
)
SELECT index_code, snapshot_date, prev_date, position_count,
       max(snapshot_date) FILTER (NOT stale) OVER (PARTITION BY index_code ORDER BY snapshot_date) AS fresh_date
FROM compared
QUALIFY stale
