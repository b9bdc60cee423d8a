WITH RECURSIVE pairs AS {similar_index_pairs},
links AS (SELECT index_a, index_b FROM pairs UNION ALL SELECT index_b, index_a FROM pairs),
reach (index_code, reached) AS (
    SELECT DISTINCT index_code, index_code FROM {portfolios}
    UNION
    SELECT index_code, index_b FROM reach JOIN links ON index_a = reached
)
SELECT index_code, min(reached) AS family_code, count(*) AS family_size FROM reach GROUP BY index_code
