SELECT file_id, source_file, landed_at, reason FROM landing_status WHERE reason IS NOT NULL
