WITH $samples
SELECT ssid, bssid, row_number() OVER (PARTITION BY ssid ORDER BY bssid) AS ap_no,
       count(*) OVER (PARTITION BY ssid) AS ap_count
FROM samples GROUP BY ssid, bssid
