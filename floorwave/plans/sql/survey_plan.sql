WITH steps AS (SELECT run_id, unnest(range(num_samples)) AS step_no FROM survey_runs), $plan
SELECT * FROM plan
