WITH $records
SELECT site_id, visit_id, x, y, ssid, bssid, $signal_statistics,
       first(channel ORDER BY record_id) AS channel, first(radio_type ORDER BY record_id) AS radio_type
FROM records GROUP BY site_id, visit_id, x, y, ssid, bssid
