SELECT file_name, file_id, octet_length(content) AS length, sha256(content) AS sha256 FROM {latest_deliveries}
