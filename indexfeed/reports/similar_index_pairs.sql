WITH members AS (SELECT index_code, symbol, count(*) OVER (PARTITION BY index_code) AS size FROM {portfolios})
SELECT a.index_code AS index_a, b.index_code AS index_b, a.size AS size_a, b.size AS size_b, count(*) AS shared_count,
       shared_count / (a.size + b.size - shared_count) AS similarity
FROM members a JOIN members b ON a.symbol = b.symbol AND a.index_code < b.index_code
GROUP BY a.index_code, b.index_code, a.size, b.size
HAVING 5 * shared_count >= 4 * (a.size + b.size - shared_count)
