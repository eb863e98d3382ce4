points AS (
    SELECT site_id, ssid, x, y, max(signal_avg) AS best, avg(signal_std) AS spread, count(DISTINCT bssid) AS ap_count
    FROM samples GROUP BY ALL
)
