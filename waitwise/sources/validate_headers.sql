SELECT file_id, source_file, landed_at, has_bom, header_names, layout, missing_columns, extra_columns, accepted
FROM landing_status WHERE is_release_name
