WITH $log_files, $places,
heard AS (SELECT site_id, count(*) AS sample_count, count(DISTINCT bssid) AS ap_count FROM samples GROUP BY ALL)
SELECT site_id, sample_count, ap_count, count(*) AS total_points, $two_decimals(avg(best)) AS average_signal,
       $finding_counts
FROM places JOIN heard USING (site_id) GROUP BY site_id, sample_count, ap_count
