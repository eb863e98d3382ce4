WITH $samples, $points
SELECT site_id, ssid, x, y, best AS best_signal,
       CASE WHEN best >= 60 THEN 'Normal' WHEN best >= 40 THEN 'Weak' ELSE 'Blind Spot' END AS map_class
FROM points
