WITH $samples,
footprints AS (
    SELECT bssid, site_id, x, y, count(*) OVER (PARTITION BY bssid) AS size
    FROM samples WHERE signal_avg >= 60 GROUP BY bssid, site_id, x, y QUALIFY size >= 10
)
SELECT a.bssid AS bssid_a, b.bssid AS bssid_b, count(*) AS shared_points,
       count(*) / (a.size + b.size - count(*)) AS shared_fraction
FROM footprints a JOIN footprints b USING (site_id, x, y) WHERE a.bssid < b.bssid
GROUP BY a.bssid, b.bssid, a.size, b.size HAVING shared_fraction >= 0.8
