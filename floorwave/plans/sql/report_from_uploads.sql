WITH samples AS (SELECT * FROM ($uploaded_samples) WHERE isfinite(x) AND isfinite(y)),
$points,
sources AS (
    SELECT site_id, ssid,
           count(*) FILTER (upload_form = 'dumps') AS dump_samples,
           count(*) FILTER (upload_form = 'records') AS record_samples,
           count(*) FILTER (upload_form = 'files') AS file_samples,
           count(*) FILTER (upload_form = 'samples') AS logged_samples
    FROM samples GROUP BY site_id, ssid
),
figures AS (
    SELECT site_id, ssid, count(*) AS total_points, $two_decimals(avg(best)) AS average_signal, $finding_counts
    FROM points GROUP BY site_id, ssid
)
SELECT * FROM sources JOIN figures USING (site_id, ssid)
