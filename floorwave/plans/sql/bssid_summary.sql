WITH $samples
SELECT ssid, bssid, count(*) AS point_count, count(DISTINCT site_id) AS site_count, avg(signal_avg) AS avg_signal,
       min(signal_avg) AS min_signal, max(signal_avg) AS max_signal, avg(signal_std) AS avg_std,
       row_number() OVER (PARTITION BY ssid ORDER BY round(avg(signal_avg), 9) DESC, bssid) AS rank_no
FROM samples GROUP BY ssid, bssid
