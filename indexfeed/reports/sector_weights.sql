WITH listed AS (SELECT * FROM {positions} LEFT JOIN listings ON code = symbol)
SELECT index_code, snapshot_date, 'sector' AS row_level, sector, count(*) AS holding_count,
       count(DISTINCT issuer_id) AS issuer_count, sum(weight_pct) AS weight_pct
FROM listed
GROUP BY index_code, snapshot_date, sector
UNION ALL
SELECT index_code, snapshot_date, 'index', NULL, count(*), count(DISTINCT issuer_id), sum(weight_pct)
FROM listed
GROUP BY index_code, snapshot_date
