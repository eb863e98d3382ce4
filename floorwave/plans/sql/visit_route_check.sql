WITH firsts AS (
    SELECT * FROM scan_dumps QUALIFY row_number() OVER (PARTITION BY run_id, visit_id ORDER BY captured_at, dump_id) = 1
),
steps AS (
    SELECT run_id, visit_id, row_number() OVER (PARTITION BY run_id ORDER BY captured_at, dump_id) - 1 AS step_no,
           x AS reported_x, y AS reported_y
    FROM firsts
),
$plan,
matched AS (
    SELECT steps.*, x AS planned_x, y AS planned_y, sqrt((x - reported_x) ^ 2 + (y - reported_y) ^ 2) AS off_by
    FROM steps LEFT JOIN plan USING (run_id, step_no)
)
SELECT * REPLACE (if(isfinite(off_by), off_by, NULL) AS off_by) FROM matched
