WITH positions AS {positions},
spans AS (SELECT index_code, symbol, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM positions GROUP BY ALL),
days AS (SELECT * FROM spans JOIN trading_days ON is_open AND trade_date BETWEEN first_date AND last_date)
SELECT d.index_code, d.symbol, trade_date, snapshot_date AS source_date, (trade_date - snapshot_date)::INT AS age_days,
       CASE WHEN age_days <= 7 THEN p.weight_pct END AS weight_pct
FROM days d
ASOF JOIN positions p ON p.index_code = d.index_code AND p.symbol = d.symbol AND trade_date >= snapshot_date
