runs AS (
    SELECT site_id, run_id,
           row_number() OVER (PARTITION BY site_id ORDER BY min(logged_at), run_id) AS run_no,
           count(*) OVER (PARTITION BY site_id) AS run_count
    FROM samples GROUP BY site_id, run_id
)
