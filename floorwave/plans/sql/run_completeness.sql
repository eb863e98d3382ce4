WITH $samples,
steps AS (SELECT run_id, unnest(range(num_samples)) AS step_no FROM survey_runs),
$plan,
planned AS (SELECT run_id, x::DOUBLE AS x, y::DOUBLE AS y, min(step_no) AS step_no FROM plan GROUP BY ALL),
sampled AS (SELECT DISTINCT run_id, x, y, true AS seen FROM samples),
matched AS (SELECT * FROM planned FULL JOIN sampled USING (run_id, x, y))
SELECT run_id, count(step_no) AS planned_points, count(step_no) FILTER (seen) AS sampled_points,
       count(step_no) FILTER (seen IS NULL) AS missing_points,
       count(seen) FILTER (step_no IS NULL) AS off_plan_points, min(step_no) FILTER (seen IS NULL) AS resume_step
FROM survey_runs LEFT JOIN matched USING (run_id) WHERE upload_form = 'samples' GROUP BY run_id
