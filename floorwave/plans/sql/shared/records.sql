checked AS (
    SELECT * REPLACE (nullif($trimmed(ssid), '') AS ssid, nullif($trimmed(bssid), '') AS bssid),
           $number(bare) AS signal
    FROM (SELECT *, replace(signal_text, '%', '') AS bare, count(*) AS copies FROM scan_records GROUP BY ALL)
),
records AS (
    SELECT * FROM checked WHERE ssid IS NOT NULL AND bssid IS NOT NULL AND signal IS NOT NULL
)
