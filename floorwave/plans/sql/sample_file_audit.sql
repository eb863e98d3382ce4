WITH $log_files
SELECT file_id, file_path, layout, len(head)::INTEGER AS width,
       if(names IS NULL, 0, records - has_header::INTEGER) AS data_records,
       (SELECT count(*) FROM samples s WHERE s.file_id = f.file_id) AS kept_records
FROM files f
