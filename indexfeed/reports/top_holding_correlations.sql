WITH changes AS (
    SELECT index_code, symbol, snapshot_date, round(weight_pct - prev_weight_pct, 6) AS change
    FROM {snapshot_steps} SEMI JOIN (SELECT * FROM {current_portfolios} WHERE weight_rank <= 10) USING (index_code, symbol)
    WHERE change IS NOT NULL
)
SELECT index_code, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INT AS day_count,
       CASE WHEN min(a.change) = max(a.change) OR min(b.change) = max(b.change) THEN NULL
            WHEN abs(corr(a.change, b.change)) < 1e-9 THEN 0
            ELSE corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b USING (index_code, snapshot_date)
WHERE a.symbol < b.symbol
GROUP BY index_code, a.symbol, b.symbol
HAVING count(*) >= 20
