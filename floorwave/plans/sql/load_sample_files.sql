WITH $log_files
SELECT * FROM samples
