WITH $samples,
levels AS (
    SELECT site_id, visit_id, channel, bssid, max(signal_avg) AS best FROM samples WHERE signal_avg >= 40 GROUP BY ALL
)
SELECT site_id, channel, a.bssid AS bssid_a, b.bssid AS bssid_b, count(*) AS shared_visits,
       avg(least(a.best, b.best)) AS mean_weaker, max(least(a.best, b.best)) AS max_weaker
FROM levels a JOIN levels b USING (site_id, visit_id, channel) WHERE a.bssid < b.bssid GROUP BY ALL
