WITH $samples, $spots,
outages AS (
    SELECT *, max(best) OVER point AS usual,
           max(best) OVER (point ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM spots WINDOW point AS (PARTITION BY site_id, ssid, x, y)
)
SELECT site_id, ssid, bssid, count(*) AS heard_points,
       count(*) FILTER (usual >= 60 AND (rest IS NULL OR rest < 60)) AS newly_weak,
       count(*) FILTER (usual >= 40 AND (rest IS NULL OR rest < 40)) AS newly_blind,
       count(*) FILTER (rest IS NULL) AS newly_unheard
FROM outages GROUP BY ALL
