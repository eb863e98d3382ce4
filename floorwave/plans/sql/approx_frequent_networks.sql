WITH $records
SELECT ssid, count(*) AS approx_records, (SELECT count(*) FROM records) AS total_records
FROM records GROUP BY ssid HAVING 200 * count(*) >= (SELECT count(*) FROM records)
