SELECT DISTINCT index_code, snapshot_date, code, name, share_class, quantity, weight FROM raw_holdings
