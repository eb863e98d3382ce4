WITH $samples
SELECT * EXCLUDE (run_id, visit_id, logged_at), $level(signal_avg) AS coverage_level FROM samples
