WITH $dump_entries
SELECT site_id, bssid, carried_ssid AS logged_ssid, nullif(own_ssid, '') AS own_ssid, count(*) AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id, bssid, carried_ssid) AS share
FROM (SELECT * REPLACE (coalesce(own_ssid, '') AS own_ssid) FROM entries) JOIN dumps USING (dump_id)
WHERE carried_ssid <> '' AND bssid <> ''
GROUP BY site_id, bssid, carried_ssid, own_ssid QUALIFY own_ssid <> carried_ssid
