WITH $records,
visits AS (SELECT site_id, visit_id, count(DISTINCT scan_no) AS scans FROM records GROUP BY ALL),
possible AS (
    SELECT site_id, ssid, bssid, sum(scans)::BIGINT AS scans_possible
    FROM (SELECT DISTINCT site_id, ssid, bssid, visit_id FROM records)
    JOIN visits USING (site_id, visit_id) GROUP BY ALL
)
SELECT site_id, ssid, bssid, count(DISTINCT visit_id) AS visits_heard,
       count(DISTINCT (visit_id, scan_no)) AS scans_heard,
       scans_possible, (scans_possible - scans_heard) / scans_possible AS dropout_rate, avg(signal) AS avg_signal
FROM records JOIN possible USING (site_id, ssid, bssid) GROUP BY site_id, ssid, bssid, scans_possible
