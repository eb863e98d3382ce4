WITH $dump_entries,
captured AS (
    SELECT site_id, visit_id, x, y, count(*) AS scans, count(*) FILTER (records = 0) AS empty_scans,
           sum(records)::BIGINT AS record_count, list(records ORDER BY scan_no, dump_id) AS records_per_scan
    FROM dump_counts GROUP BY ALL
),
logged AS (
    SELECT site_id, visit_id, x, y, count(DISTINCT (ssid, bssid)) AS pairs
    FROM dump_records WHERE signal IS NOT NULL GROUP BY ALL
)
SELECT captured.*, coalesce(pairs, 0) AS logged_rows FROM captured LEFT JOIN logged USING (site_id, visit_id, x, y)
