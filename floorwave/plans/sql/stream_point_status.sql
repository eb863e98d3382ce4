WITH $samples
SELECT site_id, ssid, x, y, max(signal_avg) AS best_signal, avg(signal_std) AS mean_std,
       count(DISTINCT bssid) AS ap_count, max(logged_at) AS last_at, $area_type(best_signal) AS area_type,
       (round(mean_std, 9) > 8) IS TRUE AS is_unstable
FROM samples GROUP BY site_id, ssid, x, y
