WITH $samples, $points
SELECT site_id, ssid, x, y, best AS signal_avg, spread AS signal_std, ap_count, $area_type(best) AS area_type,
       row_number() OVER (PARTITION BY site_id, ssid ORDER BY best, x, y) AS rank_no
FROM points WHERE best < 60
