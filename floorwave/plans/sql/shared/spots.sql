spots AS (
    SELECT site_id, ssid, bssid, x, y, max(signal_avg) AS best, avg(signal_avg) AS mean FROM samples GROUP BY ALL
)
