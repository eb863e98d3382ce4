WITH $samples,
readings AS (
    SELECT site_id, ssid, x, y, logged_at, max(signal_avg) AS best_signal, $area_type(best_signal) AS area_type
    FROM samples GROUP BY site_id, ssid, x, y, logged_at
)
SELECT *, lag(area_type, 1, 'Normal') OVER (PARTITION BY site_id, ssid, x, y ORDER BY logged_at) AS previous_type
FROM readings QUALIFY area_type <> previous_type
