WITH $dump_entries
SELECT site_id, to_timestamp(epoch_us(captured_at) // 600000000 * 600) AS window_start, count(*) AS scans,
       count(*) FILTER (records = 0) AS empty_scans, sum(records)::BIGINT AS record_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(captured_at) > 3600000000) AS late_scans
FROM dump_counts GROUP BY ALL
