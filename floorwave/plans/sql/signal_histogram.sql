WITH $samples, $points,
ranges AS (
    SELECT site_id, ssid, min(best) - if(min(best) = max(best), 0.5, 0) AS lo,
           max(best) + if(min(best) = max(best), 0.5, 0) AS hi
    FROM points GROUP BY site_id, ssid
),
bins AS (
    SELECT site_id, ssid, bin_no,
           lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high
    FROM (SELECT *, unnest(range(10))::INTEGER AS bin_no FROM ranges)
)
SELECT bins.*, count(*) FILTER (best >= bin_low - 1e-9 AND (best < bin_high - 1e-9 OR bin_no = 9)) AS point_count
FROM bins JOIN points USING (site_id, ssid) GROUP BY ALL
