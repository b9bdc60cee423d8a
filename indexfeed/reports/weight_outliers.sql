WITH positions AS {positions},
levels AS (
    SELECT index_code, symbol, median(weight_pct) AS median_weight FROM positions GROUP BY ALL HAVING count(*) >= 20
),
distances AS (SELECT *, abs(weight_pct - median_weight) AS distance FROM positions JOIN levels USING (index_code, symbol)),
spreads AS (SELECT index_code, symbol, median(distance) AS mad FROM distances GROUP BY ALL)
SELECT index_code, symbol, snapshot_date, weight_pct, median_weight, mad
FROM distances JOIN spreads USING (index_code, symbol)
WHERE round(distance, 6) > 0.5 AND round(distance, 6) > round(10 * mad, 6)
