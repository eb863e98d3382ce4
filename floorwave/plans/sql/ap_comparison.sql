WITH $samples
SELECT site_id, bssid, avg(signal_avg) AS avg_signal, count(*) AS sample_count,
       row_number() OVER (PARTITION BY site_id ORDER BY round(avg(signal_avg), 9) DESC, bssid) AS rank_no
FROM samples GROUP BY site_id, bssid
