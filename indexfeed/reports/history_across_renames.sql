WITH renamed AS (
    SELECT p.*, coalesce(r.final_code, p.symbol) AS current_symbol
    FROM {positions} p
    LEFT JOIN ticker_changes t ON t.old_code = p.symbol AND t.effective_on > p.snapshot_date AND t.new_code IS NOT NULL
    LEFT JOIN {resolve_ticker_changes} r ON r.change_id = t.change_id
    QUALIFY row_number() OVER (PARTITION BY index_code, symbol, snapshot_date ORDER BY effective_on, t.change_id DESC) = 1
)
SELECT index_code, current_symbol, count(*) AS position_count, count(DISTINCT symbol) AS symbol_count,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       max(quantity) AS quantity_max, min(quantity) AS quantity_min
FROM renamed
GROUP BY ALL
