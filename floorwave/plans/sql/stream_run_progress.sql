WITH dumps AS (
    SELECT *, count(DISTINCT scan_no) OVER (PARTITION BY run_id, visit_id) AS visit_scans
    FROM (SELECT DISTINCT * FROM scan_dumps)
)
SELECT run_id, count(*) AS scans, count(DISTINCT visit_id) AS visits,
       if(repeat_scans IS NULL, NULL, count(DISTINCT visit_id) FILTER (visit_scans >= repeat_scans)) AS complete_visits,
       num_samples AS planned_visits, visits >= num_samples AS finished, max(captured_at) AS last_at,
       last(x ORDER BY captured_at, dump_id) AS last_x, last(y ORDER BY captured_at, dump_id) AS last_y
FROM dumps LEFT JOIN survey_runs USING (run_id) GROUP BY run_id, repeat_scans, num_samples
