WITH $samples, $runs,
pairs AS (
    SELECT site_id, run_id, lag(run_id) OVER (PARTITION BY site_id ORDER BY run_no) AS previous_run_id FROM runs
),
compared AS (
    SELECT p.*, ssid, bssid, x, y, signal_avg, s.run_id = p.run_id AS is_later
    FROM pairs p JOIN samples s ON s.site_id = p.site_id AND s.run_id IN (p.run_id, p.previous_run_id)
    QUALIFY count(DISTINCT s.run_id) OVER (PARTITION BY p.site_id, p.run_id, x, y) = 2
)
SELECT site_id, run_id, ssid, bssid, previous_run_id, if(bool_or(is_later), 'appeared', 'vanished') AS change_type,
       count(DISTINCT (x, y)) AS heard_points, max(signal_avg) AS best_signal
FROM compared GROUP BY site_id, run_id, ssid, bssid, previous_run_id HAVING count(DISTINCT is_later) = 1
