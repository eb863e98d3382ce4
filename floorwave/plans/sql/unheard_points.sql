WITH $samples, $points, $places,
expected AS (
    SELECT site_id, ssid FROM points p GROUP BY site_id, ssid
    HAVING 2 * count(*) >= (SELECT count(*) FROM places WHERE site_id = p.site_id)
)
SELECT e.site_id, e.ssid, x, y, count(*) AS networks_heard, first(p.ssid ORDER BY best DESC, p.ssid) AS best_other_ssid,
       max(best) AS best_other_signal
FROM expected e JOIN points p USING (site_id) GROUP BY ALL HAVING NOT bool_or(p.ssid = e.ssid)
