WITH $samples, $layers
SELECT site_id, ssid, layer_kind, bssid, x, y, z, point_count FROM layer_points WHERE on_a_line
