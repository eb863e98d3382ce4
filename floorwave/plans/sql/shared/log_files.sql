file_lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM sample_files)
),
file_records AS (
    SELECT file_id, line_no,
           [replace(parts[1], '""', '"') || parts[2] FOR parts IN list_zip(
               [coalesce(quoted, '') FOR quoted IN regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?)?[^,]*', 1)],
               regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"?)?([^,]*)', 1))] AS fields
    FROM file_lines WHERE $trimmed(line) <> ''
),
file_shapes AS (
    SELECT file_id, site_id, file_path, received_at, arg_min(fields, line_no) AS head, min(line_no) AS head_line,
           max(len(fields)) AS widest, count(line_no) AS records
    FROM sample_files LEFT JOIN file_records USING (file_id) GROUP BY ALL
),
files AS (
    SELECT *, list_has_all(head, ['x', 'y', 'ssid', 'bssid', 'signal_avg']) AS has_header,
           CASE WHEN head IS NULL THEN 'empty'
                WHEN NOT has_header AND len(head) NOT IN (10, 11) THEN 'bad_width'
                WHEN widest > len(head) THEN 'ragged'
                WHEN has_header THEN 'header'
                ELSE 'old' || len(head) END AS layout,
           CASE layout
               WHEN 'header' THEN head
               WHEN 'old11' THEN ['x', 'y', 'ssid', 'bssid', 'signal_avg', 'signal_min', 'signal_max', 'signal_std',
                                  'scan_count', 'channel', 'radio_type']
               WHEN 'old10' THEN ['x', 'y', 'ssid', 'bssid', 'signal_avg', 'signal_min', 'signal_max',
                                  'scan_count', 'channel', 'radio_type'] END AS names
    FROM file_shapes
),
file_fields AS (
    SELECT *, $number(field) AS number
    FROM (SELECT file_id, line_no, site_id, unnest(names) AS name, unnest(fields) AS field,
                 generate_subscripts(names, 1) AS field_no
          FROM files JOIN file_records USING (file_id)
          WHERE names IS NOT NULL AND NOT (has_header AND line_no = head_line))
    QUALIFY field_no = min(field_no) OVER (PARTITION BY file_id, line_no, name)
),
samples AS (
    SELECT file_id, line_no, site_id,
           max(number) FILTER (name = 'x') AS x,
           max(number) FILTER (name = 'y') AS y,
           max(nullif(field, '')) FILTER (name = 'ssid') AS ssid,
           max(nullif(field, '')) FILTER (name = 'bssid') AS bssid,
           max(number) FILTER (name = 'signal_avg') AS signal_avg,
           max(number) FILTER (name = 'signal_min') AS signal_min,
           max(number) FILTER (name = 'signal_max') AS signal_max,
           if(bool_or(name = 'signal_std'), max(number) FILTER (name = 'signal_std'), 0) AS signal_std,
           max(TRY_CAST(number AS BIGINT)) FILTER (name = 'scan_count' AND number = floor(number)) AS scan_count,
           max(nullif(field, '')) FILTER (name = 'channel') AS channel,
           max(nullif(field, '')) FILTER (name = 'radio_type') AS radio_type
    FROM file_fields GROUP BY file_id, line_no, site_id
    HAVING x IS NOT NULL AND y IS NOT NULL AND ssid IS NOT NULL AND bssid IS NOT NULL AND signal_avg IS NOT NULL
)
