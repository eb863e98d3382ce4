WITH $records
SELECT site_id, ssid, bssid, to_timestamp((epoch_us(captured_at) // 300000000 - back) * 300) AS window_start,
       count(*) AS record_count, avg(signal) AS signal_avg, min(signal) AS signal_min, max(signal) AS signal_max
FROM (SELECT *, unnest([0, 1]) AS back FROM records) GROUP BY ALL
