WITH $samples
SELECT site_id, ssid, bssid, count(*) AS point_count, $two_decimals(avg(signal_avg)) AS avg_signal,
       min(signal_avg) AS min_signal, max(signal_avg) AS max_signal, $two_decimals(avg(signal_std)) AS avg_std,
       coalesce(sum(scan_count), 0)::BIGINT AS total_scan_count,
       arg_min(channel, sample_id) AS channel, arg_min(radio_type, sample_id) AS radio_type,
       row_number() OVER (PARTITION BY site_id, ssid ORDER BY round(avg(signal_avg), 9) DESC, bssid) AS rank_no
FROM samples GROUP BY site_id, ssid, bssid
