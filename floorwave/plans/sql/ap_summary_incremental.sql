WITH $samples
SELECT site_id, ssid, bssid, count(*) AS point_count, avg(signal_avg) AS avg_signal, min(signal_avg) AS min_signal,
       max(signal_avg) AS max_signal, avg(signal_std) AS avg_std,
       coalesce(sum(scan_count), 0)::BIGINT AS total_scan_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM samples GROUP BY site_id, ssid, bssid
