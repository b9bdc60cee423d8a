-- Every raw row with its quantity, weight and date read, or null where the text does not fit.
SELECT index_code, code AS symbol, name, share_class, file_name, loaded_at,
       snapshot_date AS date_text, quantity AS quantity_text, weight AS weight_text,
       CASE WHEN regexp_full_match(replace(quantity, '.', ''), ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(replace(quantity, '.', ''), ' ') AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(replace(weight, ',', '.'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN try_cast(trim(replace(weight, ',', '.'), ' ') AS DOUBLE) END AS weight_pct,
       CASE WHEN regexp_full_match(snapshot_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(snapshot_date[1:6] || '20' || snapshot_date[7:8], '%d-%m-%Y')::DATE
       END AS snapshot_date
FROM raw_holdings
