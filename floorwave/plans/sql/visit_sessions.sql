WITH $records,
paused AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER in_time > 30000000 AS is_new
    FROM records WINDOW in_time AS (PARTITION BY site_id, run_id, x, y ORDER BY captured_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY site_id, run_id, x, y ORDER BY captured_at) AS session_no
    FROM paused
)
SELECT site_id, run_id, x, y, min(captured_at) AS first_at, max(captured_at) AS last_at, count(*) AS record_count,
       count(DISTINCT bssid) AS ap_count, max(signal) AS best_signal
FROM numbered GROUP BY site_id, run_id, x, y, session_no
