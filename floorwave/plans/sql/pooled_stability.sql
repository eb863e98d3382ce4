WITH $samples,
weighted AS (
    SELECT *, sum(scan_count * signal_avg) OVER spot / sum(scan_count) OVER spot AS mean
    FROM samples WHERE signal_std IS NOT NULL AND scan_count > 0
    WINDOW spot AS (PARTITION BY site_id, ssid, bssid, x, y)
),
pooled AS (
    SELECT site_id, ssid, bssid, x, y, count(*) AS sample_count, sum(scan_count)::BIGINT AS total_scans,
           max(mean) AS pooled_mean, sum(scan_count * signal_std ^ 2) / total_scans AS noise,
           sum(scan_count * (signal_avg - mean) ^ 2) / total_scans AS drift
    FROM weighted GROUP BY site_id, ssid, bssid, x, y HAVING sample_count >= 2
)
SELECT * EXCLUDE (noise, drift),
       round(sqrt(noise)::DECIMAL(30, 9), 4)::DOUBLE AS within_std,
       round(sqrt(drift)::DECIMAL(30, 9), 4)::DOUBLE AS between_std,
       round(sqrt(noise + drift)::DECIMAL(30, 9), 4)::DOUBLE AS pooled_std
FROM pooled
