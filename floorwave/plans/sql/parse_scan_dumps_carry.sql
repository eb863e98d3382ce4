WITH $dump_entries
SELECT dump_id, entry_no, site_id, visit_id, captured_at, carried_ssid AS ssid, bssid, signal_text, channel,
       radio_type, nullif(own_ssid, '') AS own_ssid
FROM entries JOIN dumps USING (dump_id) WHERE carried_ssid <> '' AND bssid <> ''
