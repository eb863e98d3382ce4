WITH $samples, $points
SELECT ssid, threshold, count(*) FILTER (best < threshold) AS points_below, points_below / count(*) AS share_below,
       count(DISTINCT site_id) FILTER (best < threshold) AS sites_affected
FROM (SELECT *, unnest(range(0, 101, 5))::INTEGER AS threshold FROM points) GROUP BY ssid, threshold
