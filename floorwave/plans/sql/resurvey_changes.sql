WITH $samples, $runs,
compared AS (
    SELECT site_id, ssid, x, y, signal_avg, run_no = run_count AS is_last
    FROM samples JOIN runs USING (site_id, run_id) WHERE run_no >= run_count - 1
    QUALIFY count(DISTINCT run_id) OVER (PARTITION BY site_id, x, y) = 2
),
typed AS (
    SELECT site_id, ssid, x, y, max(signal_avg) FILTER (NOT is_last) AS before_signal,
           max(signal_avg) FILTER (is_last) AS after_signal,
           $area_type(before_signal) AS before_type, $area_type(after_signal) AS after_type
    FROM compared GROUP BY site_id, ssid, x, y
)
SELECT *, CASE WHEN before_type = after_type THEN 'same'
               WHEN before_signal IS NULL OR after_signal > before_signal THEN 'better' ELSE 'worse' END AS trend
FROM typed
