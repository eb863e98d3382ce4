WITH $samples, $points
SELECT site_id, ssid, p.x, p.y, p.best AS best_signal, count(*) AS neighbour_count, median(q.best) AS neighbour_median
FROM points p JOIN points q USING (site_id, ssid)
WHERE abs(p.x - q.x) <= 1 AND abs(p.y - q.y) <= 1 AND (p.x <> q.x OR p.y <> q.y)
GROUP BY ALL HAVING neighbour_count >= 3 AND round(abs(best_signal - neighbour_median), 9) > 20
