WITH $samples,
latest AS (
    SELECT site_id, coalesce(channel, 'unknown') AS channel, coalesce(radio_type, 'unknown') AS radio_type,
           max(signal_avg) OVER (PARTITION BY site_id, bssid) AS best
    FROM samples QUALIFY row_number() OVER (PARTITION BY site_id, bssid ORDER BY logged_at DESC, sample_id DESC) = 1
)
SELECT site_id, channel, radio_type, count(*) AS ap_count,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS ap_share, count(*) FILTER (best >= 60) AS strong_aps
FROM latest GROUP BY site_id, channel, radio_type
