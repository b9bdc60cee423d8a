SELECT row_number() OVER (ORDER BY snapshot_date DESC NULLS LAST, index_code, symbol, place)::INT AS row_no,
       * EXCLUDE (place)
FROM {refined_rows}
QUALIFY row_no <= 3
