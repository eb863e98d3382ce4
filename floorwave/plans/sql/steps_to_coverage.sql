WITH RECURSIVE $samples, $points,
numbered AS (SELECT *, row_number() OVER (ORDER BY site_id, ssid, x, y) AS id FROM points),
steps AS (
    SELECT p.id, q.id AS other FROM numbered p JOIN numbered q USING (site_id, ssid)
    WHERE q.best < 60 AND (p.x - q.x) ^ 2 + (p.y - q.y) ^ 2 <= 1
),
reached (id, moves, target) USING KEY (id) AS (
    SELECT id, 0, id FROM numbered WHERE best >= 60
    UNION ALL
    SELECT other, min(moves) + 1, min(target) FROM reached JOIN steps USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.reached) GROUP BY other
)
SELECT p.site_id, p.ssid, p.x, p.y, p.best AS best_signal, moves, t.x AS target_x, t.y AS target_y
FROM numbered p LEFT JOIN reached r USING (id) LEFT JOIN numbered t ON t.id = r.target WHERE p.best < 60
