WITH $samples
SELECT site_id, x, y, ssid, bssid, sample_id, run_id, logged_at, signal_avg, signal_std, channel FROM samples
QUALIFY row_number() OVER (PARTITION BY site_id, x, y, ssid, bssid ORDER BY logged_at DESC, sample_id DESC) = 1
