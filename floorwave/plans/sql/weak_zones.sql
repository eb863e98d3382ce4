WITH RECURSIVE $samples, $points,
weak AS (SELECT *, row_number() OVER (ORDER BY site_id, ssid, x, y) AS id FROM points WHERE best < 60),
touching AS (
    SELECT p.id, q.id AS other FROM weak p JOIN weak q USING (site_id, ssid)
    WHERE (p.x - q.x) ^ 2 + (p.y - q.y) ^ 2 <= 1
),
reached AS (
    SELECT id, id AS origin FROM touching GROUP BY id HAVING id = min(other)
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id)
)
SELECT site_id, ssid, arg_min(x, id) AS anchor_x, arg_min(y, id) AS anchor_y, count(*) AS point_count,
       count(*) FILTER (best < 40) AS blind_count, min(best) AS min_signal,
       max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM weak JOIN (SELECT id, min(origin) AS anchor FROM reached GROUP BY id) USING (id) GROUP BY site_id, ssid, anchor
