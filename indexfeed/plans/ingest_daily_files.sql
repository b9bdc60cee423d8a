SELECT * EXCLUDE (file_id, loaded_at) FROM {landed_rows}
