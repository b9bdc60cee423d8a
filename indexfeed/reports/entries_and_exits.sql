WITH first_seen AS (SELECT index_code, symbol, min(snapshot_date) AS first_date FROM {positions} GROUP BY ALL)
SELECT index_code, symbol, snapshot_date, prev_date,
       CASE WHEN s.weight_pct IS NULL THEN 'exit' WHEN first_date < snapshot_date THEN 're_entry' ELSE 'entry' END AS event,
       coalesce(s.weight_pct, prev_weight_pct) AS weight_pct
FROM {snapshot_steps} s JOIN first_seen USING (index_code, symbol)
WHERE s.weight_pct IS NULL OR prev_weight_pct IS NULL
