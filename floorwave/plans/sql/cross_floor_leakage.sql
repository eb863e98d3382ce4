WITH $samples,
judged AS (SELECT *, signal_avg = max(signal_avg) OVER (PARTITION BY site_id, ssid, x, y) AS serves FROM samples),
heard AS (
    SELECT site_id, campus, building, floor_no, bssid, max(signal_avg) AS peak_signal,
           count(DISTINCT (x, y)) AS heard_points, count(DISTINCT (x, y)) FILTER (serves) AS serving_points
    FROM judged JOIN sites USING (site_id)
    WHERE campus <> '' AND building <> '' AND floor_no IS NOT NULL GROUP BY ALL
)
SELECT site_id, bssid, first_value(site_id) OVER home_first AS home_site_id,
       floor_no::BIGINT - first_value(floor_no) OVER home_first AS floor_gap, peak_signal, heard_points, serving_points
FROM heard
WINDOW home_first AS (PARTITION BY campus, building, bssid ORDER BY peak_signal DESC, heard_points DESC, site_id)
