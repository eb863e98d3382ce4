WITH $dump_entries
SELECT site_id, visit_id, x, y, ssid, bssid, $signal_statistics,
       nullif(first(channel ORDER BY dump_id, entry_no), '') AS channel,
       nullif(first(radio_type ORDER BY dump_id, entry_no), '') AS radio_type
FROM dump_records WHERE signal IS NOT NULL GROUP BY site_id, visit_id, x, y, ssid, bssid
