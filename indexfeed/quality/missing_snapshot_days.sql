WITH delivered AS (SELECT DISTINCT index_code, snapshot_date AS trade_date FROM {typed_rows}),
expected AS (
    SELECT index_code, trade_date, row_number() OVER (PARTITION BY index_code ORDER BY trade_date) AS day_no
    FROM index_definitions JOIN trading_days
      ON is_open AND coalesce(trade_date >= launched_on, true) AND coalesce(trade_date <= closed_on, true)
    WHERE trade_date <= (SELECT max(trade_date) FROM delivered)
),
missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY index_code ORDER BY trade_date) AS run
    FROM expected ANTI JOIN delivered USING (index_code, trade_date)
)
SELECT index_code, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*)::INT AS missing_days
FROM missing
GROUP BY index_code, run
