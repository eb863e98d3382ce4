WITH $samples,
monthly AS (
    SELECT site_id, ssid, date_trunc('month', make_timestamp(epoch_us(logged_at)))::DATE AS month_start, x, y,
           max(signal_avg) AS best
    FROM samples GROUP BY ALL
)
SELECT site_id, ssid, month_start, count(*) AS total_points, count(*) FILTER (best < 60) AS weak_count,
       count(*) FILTER (best < 40) AS blind_count, avg(best) AS average_signal,
       lag(avg(best)) OVER (PARTITION BY site_id, ssid ORDER BY month_start) AS previous_average
FROM monthly GROUP BY site_id, ssid, month_start
