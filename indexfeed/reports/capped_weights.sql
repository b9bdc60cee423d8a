-- Caps the holdings that exceed the cap, shares the excess out, and repeats until none exceeds it.
WITH RECURSIVE held AS (
    SELECT index_code, symbol, snapshot_date, weight_pct, count(*) OVER (PARTITION BY index_code) AS size,
           CASE WHEN cap_pct > 0 THEN cap_pct ELSE 10 END AS cap
    FROM {portfolios} LEFT JOIN index_definitions USING (index_code)
    WHERE weight_pct > 0
),
passes (index_code, factor) AS (
    SELECT DISTINCT index_code, 0::DOUBLE FROM held WHERE size * cap > 100
    UNION ALL
    SELECT index_code,
           (100 - sum(if(factor * weight_pct > cap, cap, 0))) / sum(if(factor * weight_pct > cap, 0, weight_pct)) AS raised
    FROM passes JOIN held USING (index_code)
    GROUP BY index_code, factor
    HAVING raised > factor * (1 + 1e-12)
)
SELECT index_code, symbol, snapshot_date, weight_pct,
       CASE WHEN size * cap <= 100 THEN 100 / size ELSE least(cap, factor * weight_pct) END AS capped_pct
FROM held LEFT JOIN (SELECT index_code, max(factor) AS factor FROM passes GROUP BY index_code) USING (index_code)
