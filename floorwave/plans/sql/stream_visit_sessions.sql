WITH $records,
paused AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER in_time > 30000000 AS is_new
    FROM records WHERE epoch_us(received_at) - epoch_us(captured_at) <= 3600000000
    WINDOW in_time AS (PARTITION BY site_id, run_id, x, y, ssid, bssid ORDER BY captured_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER in_time AS session_no FROM paused
    WINDOW in_time AS (PARTITION BY site_id, run_id, x, y, ssid, bssid ORDER BY captured_at)
)
SELECT site_id, run_id, x, y, ssid, bssid, min(captured_at) AS first_at, max(captured_at) AS last_at,
       $signal_statistics,
       first(channel ORDER BY captured_at, record_id) AS channel,
       first(radio_type ORDER BY captured_at, record_id) AS radio_type
FROM numbered GROUP BY site_id, run_id, x, y, ssid, bssid, session_no
