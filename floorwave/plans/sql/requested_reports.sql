WITH $samples,
selected AS (
    SELECT request_id, x, y, max(signal_avg) AS best, avg(signal_std) AS spread
    FROM report_requests JOIN samples USING (site_id) WHERE coalesce(ssid_filter, '') IN ('', ssid) GROUP BY ALL
)
SELECT request_id, coalesce(nullif(ssid_filter, ''), 'ALL') AS filter_label,
       if(count(best) > 0, 'ok', 'no_data') AS status, count(best) AS total_points,
       $two_decimals(avg(best)) AS average_signal,
       count(*) FILTER (best < if(isfinite(weak_threshold), weak_threshold, 60)) AS weak_count,
       count(*) FILTER (best < if(isfinite(blind_threshold), blind_threshold, 40)) AS blind_count,
       count(*) FILTER (round(spread, 9) > if(isfinite(std_threshold), std_threshold, 8)) AS unstable_count
FROM report_requests LEFT JOIN selected USING (request_id) GROUP BY request_id, ssid_filter
