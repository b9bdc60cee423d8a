WITH labels AS (
    SELECT symbol, snapshot_date, name, share_class
    FROM {observations}
    WHERE snapshot_date IS NOT NULL AND name IS NOT NULL AND share_class IS NOT NULL
    GROUP BY symbol, snapshot_date, name, share_class
    QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY count(*) DESC, name, share_class) = 1
),
versions AS (
    SELECT * FROM labels
    QUALIFY (name, share_class) IS DISTINCT FROM lag((name, share_class)) OVER (PARTITION BY symbol ORDER BY snapshot_date)
)
SELECT symbol, row_number() OVER by_date::INT AS version_no, name, share_class, snapshot_date AS valid_from,
       lead(snapshot_date) OVER by_date AS valid_to
FROM versions
WINDOW by_date AS (PARTITION BY symbol ORDER BY snapshot_date)
