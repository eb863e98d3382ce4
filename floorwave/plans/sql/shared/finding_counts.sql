count(*) FILTER (best < 60) AS weak_count,
count(*) FILTER (best < 40) AS blind_count,
count(*) FILTER (round(spread, 9) > 8) AS unstable_count
