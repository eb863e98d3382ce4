WITH $samples, $places
SELECT site_id, x, y, best AS best_signal, '(' || trunc(x)::BIGINT || ',' || trunc(y)::BIGINT || ')' AS point_label
FROM places
