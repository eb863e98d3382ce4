WITH RECURSIVE $samples, $spots,
links AS (
    SELECT DISTINCT ssid, a.bssid, b.bssid AS other FROM spots a JOIN spots b USING (site_id, ssid, x, y)
    WHERE a.best >= 60 AND b.best >= 60
),
reached AS (
    SELECT DISTINCT ssid, bssid, bssid AS origin FROM spots
    UNION
    SELECT ssid, other, origin FROM reached JOIN links USING (ssid, bssid)
)
SELECT ssid, bssid, min(origin) AS domain_bssid, count(*) OVER (PARTITION BY ssid, min(origin)) AS domain_size
FROM reached GROUP BY ssid, bssid
