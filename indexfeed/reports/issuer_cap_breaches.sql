SELECT index_code, snapshot_date, issuer_id, sum(weight_pct) AS issuer_weight_pct, cap_pct, count(*) AS symbol_count
FROM {positions} JOIN listings ON code = symbol JOIN index_definitions USING (index_code)
GROUP BY ALL
HAVING round(issuer_weight_pct, 6) > cap_pct
