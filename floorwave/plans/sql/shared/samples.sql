samples AS (
    SELECT * REPLACE (
        if(isfinite(signal_min), signal_min, NULL) AS signal_min,
        if(isfinite(signal_max), signal_max, NULL) AS signal_max,
        if(isfinite(signal_std), signal_std, NULL) AS signal_std,
        nullif(channel, '') AS channel,
        nullif(radio_type, '') AS radio_type)
    FROM survey_samples
    WHERE isfinite(x) AND isfinite(y) AND isfinite(signal_avg) AND ssid <> '' AND bssid <> ''
)
