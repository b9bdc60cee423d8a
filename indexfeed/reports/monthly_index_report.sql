WITH dated AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start,
           snapshot_date = max(snapshot_date) OVER (PARTITION BY index_code, month_start) AS at_close
    FROM {positions}
),
months AS (
    SELECT index_code, month_start, count(DISTINCT snapshot_date) AS snapshot_count,
           count(*) / snapshot_count AS mean_holdings, count(DISTINCT symbol) AS symbol_count,
           max(snapshot_date) AS closing_date,
           first(symbol ORDER BY weight_pct DESC, symbol) FILTER (at_close) AS top_symbol,
           max(weight_pct) FILTER (at_close) AS top_weight_pct,
           list(symbol) FILTER (at_close) AS members,
           lag(list(symbol) FILTER (at_close)) OVER (PARTITION BY index_code ORDER BY month_start) AS prev_members
    FROM dated
    GROUP BY index_code, month_start
)
SELECT index_code, month_start, title, snapshot_count, mean_holdings, symbol_count, closing_date, top_symbol,
       top_weight_pct,
       CASE WHEN prev_members IS NOT NULL THEN len(members) - len(list_intersect(members, prev_members)) END AS added_count,
       len(prev_members) - len(list_intersect(members, prev_members)) AS removed_count
FROM months LEFT JOIN index_definitions USING (index_code)
