$two_decimals(avg(signal)) AS signal_avg,
$two_decimals(min(signal)) AS signal_min,
$two_decimals(max(signal)) AS signal_max,
$two_decimals(stddev_pop(signal)) AS signal_std,
count(*) AS scan_count
