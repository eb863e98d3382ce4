WITH $samples, $places,
located AS (
    SELECT places.*, coalesce(campus, '(unknown)') AS campus, coalesce(building, '(unknown)') AS building
    FROM places LEFT JOIN sites USING (site_id)
),
levels AS (
    SELECT 'building' AS rollup_level, * FROM located
    UNION ALL SELECT 'campus', * REPLACE ('' AS building) FROM located
    UNION ALL SELECT 'all', * REPLACE ('' AS campus, '' AS building) FROM located
)
SELECT rollup_level, campus, building, count(DISTINCT site_id) AS site_count, count(*) AS total_points,
       $finding_counts, avg(best) AS average_signal
FROM levels GROUP BY ALL
