WITH $samples, $spots,
ranked AS (
    SELECT site_id, ssid, x, y, list(s ORDER BY best DESC, bssid) AS aps, count(*) FILTER (best >= 60) AS good_aps
    FROM spots s GROUP BY ALL
)
SELECT site_id, ssid, x, y, aps[1].bssid AS best_bssid, aps[1].best AS best_signal,
       aps[2].bssid AS second_bssid, aps[2].best AS second_signal, good_aps
FROM ranked
