places AS (
    SELECT site_id, x, y, max(signal_avg) AS best, avg(signal_std) AS spread FROM samples GROUP BY ALL
)
