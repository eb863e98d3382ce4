WITH logged AS (WITH $samples SELECT * FROM samples),
dumped AS (
    SELECT * FROM ($dump_samples) NATURAL JOIN (
        SELECT site_id, visit_id, x, y, min(run_id) AS run_id, max(captured_at) AS logged_at
        FROM scan_dumps GROUP BY ALL)
),
recorded AS (
    WITH $records
    SELECT * FROM (
        SELECT site_id, visit_id, x, y, ssid, bssid, $signal_statistics,
               nullif(first(channel ORDER BY record_id), '') AS channel,
               nullif(first(radio_type ORDER BY record_id), '') AS radio_type
        FROM records GROUP BY site_id, visit_id, x, y, ssid, bssid
    ) NATURAL JOIN (
        SELECT site_id, visit_id, x, y, min(run_id) AS run_id, max(captured_at) AS logged_at
        FROM scan_records GROUP BY ALL)
),
filed AS (
    WITH $log_files
    SELECT samples.*, run_id, -file_id AS visit_id, received_at AS logged_at
    FROM samples JOIN sample_files USING (file_id) WHERE file_id IN (
        SELECT last(file_id ORDER BY received_at, file_id) FROM files WHERE names IS NOT NULL
        GROUP BY site_id, file_path)
)
SELECT *, 'samples' AS upload_form FROM logged
UNION ALL BY NAME SELECT *, 'dumps' AS upload_form FROM dumped
UNION ALL BY NAME SELECT *, 'records' AS upload_form FROM recorded
UNION ALL BY NAME SELECT *, 'files' AS upload_form FROM filed
