WITH $samples
SELECT site_id, ssid, $level(signal_avg) AS coverage_level, count(*) AS sample_count,
       row_number() OVER (PARTITION BY site_id, ssid ORDER BY count(*) DESC, max(signal_avg) DESC) AS rank_no
FROM samples GROUP BY site_id, ssid, coverage_level
