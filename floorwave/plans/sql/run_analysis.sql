WITH $samples, $points, $layers,
aps AS (SELECT site_id, ssid, count(DISTINCT bssid) AS ap_rows FROM samples GROUP BY ALL),
heatmaps AS (
    SELECT site_id, ssid, count(*) FILTER (layer_kind = 'ap') AS ap_heatmaps,
           count(*) FILTER (layer_kind <> 'ap') AS combined_heatmaps, count(*) FILTER (on_a_line) AS fallback_heatmaps
    FROM (SELECT DISTINCT site_id, ssid, layer_kind, bssid, on_a_line FROM layer_points) GROUP BY ALL
),
figures AS (
    SELECT site_id, ssid, count(*) AS point_rows, $finding_counts, $two_decimals(avg(best)) AS average_signal
    FROM points GROUP BY site_id, ssid
)
SELECT site_id, ap_rows, ap_heatmaps, combined_heatmaps, fallback_heatmaps, point_rows,
       weak_count AS blind_spot_rows, unstable_count AS unstable_rows, average_signal
FROM aps JOIN heatmaps USING (site_id, ssid) JOIN figures USING (site_id, ssid) WHERE ssid = 'Velmora-Roam'
