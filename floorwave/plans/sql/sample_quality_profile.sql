WITH nulled AS (
    SELECT site_id, visit_id, ssid, bssid, scan_count,
           (isfinite(x) AND isfinite(y)) IS TRUE AS placed, (ssid <> '' AND bssid <> '') IS TRUE AS is_named,
           if(isfinite(signal_avg), signal_avg, NULL) AS mean, if(isfinite(signal_min), signal_min, NULL) AS low,
           if(isfinite(signal_max), signal_max, NULL) AS high, if(isfinite(signal_std), signal_std, NULL) AS spread,
           placed AND is_named AND mean IS NOT NULL AS usable
    FROM survey_samples
)
SELECT site_id, count(*) AS total_rows, count(*) FILTER (usable) AS usable_rows,
       count(*) FILTER (NOT placed) AS no_position, count(*) FILTER (NOT is_named) AS no_name,
       count(*) - count(mean) AS no_signal, count(*) - count(spread) AS no_std,
       count(*) FILTER (mean NOT BETWEEN 0 AND 100) AS out_of_range,
       count(*) FILTER (low > mean OR high < mean) AS bad_bounds,
       count(*) FILTER (coalesce(scan_count, 0) < 1) AS bad_count,
       usable_rows - count(DISTINCT (visit_id, ssid, bssid)) FILTER (usable) AS repeated_rows
FROM nulled GROUP BY site_id
