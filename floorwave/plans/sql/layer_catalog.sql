WITH $samples,
layers AS (
    SELECT site_id, ssid, bssid,
           'heatmap_' || regexp_replace(ssid || '_' || bssid, '[^A-Za-z0-9._-]+', '-', 'g') AS layer_key,
           concat_ws(chr(10), 'Wi-Fi Signal Heatmap', 'SSID: ' || ssid, 'BSSID: ' || bssid) AS title,
           count(DISTINCT (x, y)) AS point_count, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
           count(DISTINCT signal_avg) AS distinct_values
    FROM samples GROUP BY site_id, ssid, bssid
)
SELECT *, distinct_values = 1 AS is_flat, count(*) OVER (PARTITION BY site_id, lower(layer_key)) AS same_key_layers
FROM layers
