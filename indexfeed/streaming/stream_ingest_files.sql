SELECT * EXCLUDE (loaded_at) FROM {landed_rows}
