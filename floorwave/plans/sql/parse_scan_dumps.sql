WITH $dump_entries
SELECT dump_id, entry_no, site_id, visit_id, captured_at, ssid, bssid, signal_text, channel, radio_type
FROM dump_records
