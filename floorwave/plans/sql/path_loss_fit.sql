WITH $samples, $spots,
peaked AS (
    SELECT *, first(x) OVER from_peak AS peak_x, first(y) OVER from_peak AS peak_y FROM spots
    WINDOW layer AS (PARTITION BY site_id, ssid, bssid),
           from_peak AS (PARTITION BY site_id, ssid, bssid ORDER BY round(mean, 9) DESC, x, y)
    QUALIFY count(*) OVER layer >= 8 AND count(DISTINCT round(mean, 9)) OVER layer > 1
),
fitted AS (
    SELECT *, regr_intercept(mean, reach) OVER layer AS a, regr_slope(mean, reach) OVER layer AS b
    FROM (SELECT *, log10(1 + sqrt((x - peak_x) ^ 2 + (y - peak_y) ^ 2)) AS reach FROM peaked)
    WINDOW layer AS (PARTITION BY site_id, ssid, bssid)
)
SELECT site_id, ssid, bssid, count(*) AS point_count, peak_x, peak_y, round(max(a), 6) AS intercept,
       round(max(b), 6) AS slope, round(sqrt(avg((mean - a - b * reach) ^ 2)), 6) AS rmse
FROM fitted GROUP BY site_id, ssid, bssid, peak_x, peak_y
