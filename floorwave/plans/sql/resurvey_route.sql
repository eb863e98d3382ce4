WITH $samples, $places,
stops AS (
    SELECT site_id, x, y,
           CASE WHEN best >= 60 THEN 'unstable' WHEN round(spread, 9) > 8 THEN 'both' ELSE 'weak' END AS reason,
           if(dense_rank() OVER (PARTITION BY site_id ORDER BY y) % 2 = 1, x, -x) AS along
    FROM places WHERE best < 60 OR round(spread, 9) > 8
),
legs AS (
    SELECT *, row_number() OVER walk AS stop_no,
           coalesce(sqrt((x - lag(x) OVER walk) ^ 2 + (y - lag(y) OVER walk) ^ 2), 0) AS leg
    FROM stops WINDOW walk AS (PARTITION BY site_id ORDER BY y, along)
)
SELECT site_id, x, y, reason, stop_no, sum(leg) OVER (PARTITION BY site_id ORDER BY stop_no) AS walked FROM legs
