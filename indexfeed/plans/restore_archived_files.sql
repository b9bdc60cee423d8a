SELECT * EXCLUDE (file_id) FROM {archive_landing_folder}
