SELECT site_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y,
       nullif(ssid, '') AS ssid, nullif(bssid, '') AS bssid,
       if(isfinite(signal_avg), signal_avg, NULL) AS signal_avg,
       if(isfinite(signal_min), signal_min, NULL) AS signal_min,
       if(isfinite(signal_max), signal_max, NULL) AS signal_max,
       if(isfinite(signal_std), signal_std, 0) AS signal_std,
       scan_count, nullif(channel, '') AS channel, nullif(radio_type, '') AS radio_type
FROM survey_samples
