WITH $samples, $points,
strongest AS (
    SELECT site_id, ssid, bssid, avg(signal_avg) AS mean FROM samples GROUP BY site_id, ssid, bssid
    QUALIFY row_number() OVER (PARTITION BY site_id, ssid ORDER BY round(mean, 9) DESC, bssid) = 1
),
figures AS (
    SELECT site_id, ssid, count(*) AS total_points, $two_decimals(avg(best)) AS average_signal, $finding_counts,
           first(p ORDER BY best, x, y) AS weakest,
           first(p ORDER BY round(spread, 9) DESC, x, y) FILTER (spread IS NOT NULL) AS shakiest
    FROM points p GROUP BY site_id, ssid
)
SELECT figures.* EXCLUDE (weakest, shakiest), bssid AS strongest_bssid, $two_decimals(mean) AS strongest_avg,
       weakest.x AS weakest_x, weakest.y AS weakest_y, $two_decimals(weakest.best) AS weakest_signal,
       shakiest.x AS unstable_x, shakiest.y AS unstable_y, $two_decimals(shakiest.spread) AS unstable_std
FROM figures JOIN strongest USING (site_id, ssid)
