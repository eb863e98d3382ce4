SELECT row_number() OVER (
           ORDER BY sample_id NULLS LAST, logged_at, upload_form, visit_id, line_no, site_id, ssid, bssid, x, y
       ) AS sample_id,
       site_id, run_id, visit_id, logged_at, x, y, ssid, bssid, signal_avg, signal_min, signal_max, signal_std,
       scan_count, channel, radio_type, upload_form
FROM ($uploaded_samples)
