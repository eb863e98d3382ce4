WITH $records
SELECT record_id, ssid, bssid, signal AS signal_value,
       CASE WHEN ssid IS NULL THEN 'no_ssid' WHEN bssid IS NULL THEN 'no_bssid'
            WHEN signal IS NULL THEN 'bad_signal' ELSE 'valid' END AS status,
       copies
FROM checked
