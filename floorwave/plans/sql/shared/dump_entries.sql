dumps AS (SELECT DISTINCT * FROM scan_dumps),
dump_lines AS (
    SELECT dump_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT dump_id, regexp_split_to_array(dump_text, '[\n-\r\x{85}\x{2028}\x{2029}]') AS lines FROM dumps)
),
labelled AS (
    SELECT dump_id, line_no, $trimmed(split_part(line, ':', 1)) AS label, $trimmed(rest) AS value
    FROM (SELECT *, substr(line, strpos(line, ':') + 1) AS rest FROM dump_lines WHERE contains(line, ':'))
),
placed AS (
    SELECT *,
           count(*) FILTER (regexp_full_match(label, 'BSSID[\t\p{Zs}]+[0-9]+')) OVER so_far AS entry_no,
           last_value(if(regexp_full_match(label, 'SSID[\t\p{Zs}]+[0-9]+'), value, NULL) IGNORE NULLS) OVER so_far
               AS network
    FROM labelled WINDOW so_far AS (PARTITION BY dump_id ORDER BY line_no)
),
entries AS (
    SELECT dump_id, entry_no::INTEGER AS entry_no,
           first(network ORDER BY line_no) AS own_ssid,
           last(network ORDER BY line_no) AS carried_ssid,
           first(value ORDER BY line_no) AS bssid,
           arg_max(value, line_no) FILTER (label IN ('Signal', '信号')) AS signal_text,
           arg_max(value, line_no) FILTER (label IN ('Channel', '信道', '频道', '信道号')) AS channel,
           arg_max(value, line_no) FILTER (label IN ('Radio type', '无线电类型')) AS radio_type
    FROM placed WHERE entry_no > 0 GROUP BY ALL
),
dump_records AS (
    SELECT *, own_ssid AS ssid, $number(bare) AS signal
    FROM (SELECT *, replace(signal_text, '%', '') AS bare FROM entries WHERE own_ssid <> '' AND bssid <> '')
    JOIN dumps USING (dump_id)
),
dump_counts AS (
    SELECT *, (SELECT count(*) FROM dump_records r WHERE r.dump_id = d.dump_id) AS records FROM dumps d
)
