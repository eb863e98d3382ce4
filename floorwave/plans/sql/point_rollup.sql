WITH $samples
SELECT site_id, x, y, max(signal_avg) AS best_signal, avg(signal_avg) AS mean_signal, avg(signal_std) AS mean_std,
       count(DISTINCT bssid) AS ap_count, count(*) AS sample_count
FROM samples GROUP BY ALL
