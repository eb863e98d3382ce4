WITH $samples, $places,
strongest AS (
    SELECT site_id, ssid, bssid, avg(signal_avg) AS mean FROM samples GROUP BY site_id, ssid, bssid
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY ssid, round(mean, 9) DESC, bssid) = 1
),
figures AS (
    SELECT site_id, count(*) AS total_points, avg(best) AS average, $finding_counts,
           first(p ORDER BY best, x, y) AS weakest,
           first(p ORDER BY round(spread, 9) DESC, x, y) FILTER (spread IS NOT NULL) AS shakiest
    FROM places p GROUP BY site_id
)
SELECT site_id, unnest(range(1, 10))::INTEGER AS line_no, unnest([
    'SSID Filter: ALL',
    'Total Sampling Points: ' || total_points,
    'Average Signal: ' || $two_decimals(average),
    'Weak Coverage Count (< 60): ' || weak_count,
    'Blind Spot Count (< 40): ' || blind_count,
    'Unstable Area Count (std > 8): ' || unstable_count,
    'Strongest AP: ' || ssid || ' / ' || bssid || ' / avg=' || $two_decimals(mean),
    'Weakest Area: (' || trunc(weakest.x)::BIGINT || ', ' || trunc(weakest.y)::BIGINT
        || ') / signal=' || $two_decimals(weakest.best),
    'Most Unstable Area: ' || coalesce('(' || trunc(shakiest.x)::BIGINT || ', ' || trunc(shakiest.y)::BIGINT
        || ') / std=' || $two_decimals(shakiest.spread), 'N/A')]) AS line_text
FROM figures JOIN strongest USING (site_id)
