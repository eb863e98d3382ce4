WITH $samples, $runs,
readings AS (
    SELECT site_id, ssid, x, y, run_id, run_no, max(signal_avg) AS best
    FROM samples JOIN runs USING (site_id, run_id) GROUP BY ALL
),
marked AS (
    SELECT *, max(best) OVER (PARTITION BY site_id, ssid, x, y ORDER BY run_no DESC) < 60 AS in_streak FROM readings
)
SELECT site_id, ssid, x, y, count(*) AS runs_seen, count(*) FILTER (in_streak) AS streak_runs,
       arg_min(run_id, run_no) FILTER (in_streak) AS since_run_id, max(best) FILTER (in_streak) AS streak_best
FROM marked GROUP BY ALL HAVING streak_runs >= 2
