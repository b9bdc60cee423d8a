-- Today's code of every ticker and day that the holdings, prices or splits name.
SELECT named.code, day, coalesce(r.final_code, named.code) AS security
FROM (SELECT symbol AS code, snapshot_date AS day FROM {observations}
      UNION SELECT upper(trim(symbol, ' ')), snapshot_date FROM {observations}
      UNION SELECT code, trade_date FROM closing_prices
      UNION SELECT code, effective_on FROM share_splits) named
LEFT JOIN ticker_changes t ON t.old_code = named.code AND t.effective_on > day AND t.new_code IS NOT NULL
LEFT JOIN {resolve_ticker_changes} r ON r.change_id = t.change_id
QUALIFY row_number() OVER (PARTITION BY named.code, day ORDER BY effective_on, t.change_id DESC) = 1
