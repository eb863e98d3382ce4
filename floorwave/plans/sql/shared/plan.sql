plan AS (
    SELECT run_id, step_no, site_id,
           if(j // grid_width % 2 = 0, j % grid_width + 1, grid_width - j % grid_width)::INTEGER AS x,
           (j // grid_width + 1)::INTEGER AS y,
           (step_no // (grid_width::BIGINT * grid_height) + 1)::INTEGER AS lap_no
    FROM (SELECT *, step_no % (grid_width::BIGINT * grid_height) AS j
          FROM steps JOIN survey_runs USING (run_id) WHERE grid_width >= 1 AND grid_height >= 1)
)
