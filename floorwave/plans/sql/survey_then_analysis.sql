WITH $samples, $records,
surveyed AS (SELECT site_id, ssid, x, y, $signal_statistics FROM records GROUP BY site_id, visit_id, x, y, ssid, bssid),
whole_log AS (SELECT *, true AS is_old FROM samples UNION ALL BY NAME SELECT *, false AS is_old FROM surveyed),
points AS (
    SELECT site_id, ssid, x, y, max(signal_avg) AS best, avg(signal_std) AS spread,
           count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM whole_log GROUP BY ALL
)
SELECT site_id, ssid, sum(old_rows)::BIGINT AS old_samples, sum(new_rows)::BIGINT AS new_samples,
       count(*) AS total_points, $two_decimals(avg(best)) AS average_signal, $finding_counts
FROM points GROUP BY site_id, ssid
