WITH $samples,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, bssid ORDER BY logged_at, sample_id) AS nth,
           row_number() OVER (PARTITION BY site_id, bssid, channel ORDER BY logged_at, sample_id) AS nth_on_channel
    FROM samples WHERE channel IS NOT NULL
),
stretches AS (
    SELECT site_id, bssid, channel, min(nth) AS first_nth, min(logged_at) AS valid_from, count(*) AS sample_count
    FROM numbered GROUP BY site_id, bssid, channel, nth - nth_on_channel
)
SELECT site_id, bssid, row_number() OVER in_time AS version_no, channel, valid_from,
       lead(valid_from) OVER in_time AS valid_to, sample_count
FROM stretches WINDOW in_time AS (PARTITION BY site_id, bssid ORDER BY first_nth)
