SELECT * EXCLUDE (place) FROM {refined_rows}
