SELECT symbol, count(*) AS obs_count, count(DISTINCT index_code) AS index_count,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       symbol IN (SELECT old_code FROM ticker_changes) AS former_ticker,
       (SELECT code FROM listings
        WHERE code = translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       ) AS suggested_code
FROM {observations}
WHERE symbol NOT IN (SELECT code FROM listings)
GROUP BY symbol
