WITH $samples, $points,
scored AS (
    SELECT *, 'weakest' AS list_name, best AS score, best AS badness FROM points
    UNION ALL
    SELECT *, 'unstable', spread, -spread FROM points WHERE spread IS NOT NULL
)
SELECT ssid, list_name,
       row_number() OVER (PARTITION BY ssid, list_name ORDER BY round(badness, 9), site_id, x, y) AS rank_no,
       site_id, x, y, score
FROM scored QUALIFY rank_no <= 10
