WITH $log_files,
paths AS (
    SELECT site_id, file_path, count(*) AS uploads,
           first(file_id ORDER BY received_at DESC, file_id DESC) FILTER (names IS NOT NULL) AS file_id
    FROM files GROUP BY site_id, file_path
)
SELECT site_id, file_path, uploads, file_id, count(line_no) AS stored_rows, avg(signal_avg) AS avg_signal
FROM paths LEFT JOIN samples USING (site_id, file_id) GROUP BY ALL
