WITH $samples,
stops AS (
    SELECT site_id, ssid, run_id, visit_id, min(logged_at) AS reached_at, max(signal_avg) AS signal,
           first(bssid ORDER BY signal_avg DESC, bssid) AS to_bssid
    FROM samples GROUP BY ALL
),
moves AS (
    SELECT *, lag(to_bssid) OVER walk AS from_bssid, lag(signal) OVER walk AS signal_before FROM stops
    WINDOW walk AS (PARTITION BY site_id, ssid, run_id ORDER BY reached_at, visit_id)
)
SELECT site_id, ssid, from_bssid, to_bssid, count(*) AS handovers,
       count(*) FILTER (signal_before < 60) AS late_handovers, avg(signal_before) AS mean_signal_before
FROM moves WHERE from_bssid <> to_bssid GROUP BY ALL
