WITH month_ends AS (
    SELECT max(trade_date) AS as_of_date FROM trading_days WHERE is_open GROUP BY date_trunc('month', trade_date)
)
SELECT as_of_date, index_code, symbol, snapshot_date, quantity, weight_pct
FROM {positions} JOIN month_ends ON as_of_date - snapshot_date BETWEEN 0 AND 10
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY as_of_date, index_code)
