WITH $records,
limits AS (SELECT DISTINCT site_id, scan_no AS scan_limit FROM records),
shortened AS (
    SELECT site_id, scan_limit, visit_id, x, y, ssid, $signal_statistics
    FROM records JOIN limits USING (site_id) WHERE scan_no <= scan_limit
    GROUP BY site_id, scan_limit, visit_id, x, y, ssid, bssid
),
readings AS (
    SELECT site_id, scan_limit, visit_id, x, y, ssid, max(signal_avg) AS best, round(avg(signal_std), 9) > 8 AS unstable
    FROM shortened GROUP BY ALL
),
complete AS (SELECT * FROM readings QUALIFY scan_limit = max(scan_limit) OVER (PARTITION BY site_id)),
totals AS (SELECT site_id, count(*) AS reading_count FROM complete GROUP BY ALL)
SELECT site_id, early.scan_limit, reading_count, reading_count - count(*) AS unheard_count,
       count(*) FILTER ($area_type(early.best) <> $area_type(complete.best)) AS type_changes,
       count(*) FILTER (early.unstable <> complete.unstable) AS stability_changes,
       avg(abs(early.best - complete.best)) AS mean_abs_error
FROM readings AS early JOIN complete USING (site_id, visit_id, x, y, ssid) JOIN totals USING (site_id)
GROUP BY site_id, early.scan_limit, reading_count
