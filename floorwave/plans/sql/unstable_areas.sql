WITH $samples, $points
SELECT site_id, ssid, x, y, best AS signal_avg, spread AS signal_std, ap_count,
       row_number() OVER (PARTITION BY site_id, ssid ORDER BY round(spread, 9) DESC, x, y) AS rank_no
FROM points WHERE round(spread, 9) > 8
