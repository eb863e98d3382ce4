"""Tests for jobs with no SQL equivalent: greedy plans against brute force, estimates against exact counts."""

import math
from bisect import bisect_left, bisect_right

from floorwave.plans import radio, trends
from tests import brute_force
from tests.support import (
    HOME_NETWORK,
    assert_rows_equal,
    group_by_prefix,
    query,
    collect_sorted,
)


def test_essential_ap_set(spark, any_dir):
    usable_samples = query(
        any_dir,
        "WITH $samples SELECT site_id, ssid, bssid, x, y FROM samples WHERE signal_avg >= 60",
    )
    expected = [
        (*network, rank, bssid, gain, covered)
        for network, ap_points in group_by_prefix(
            collect_sorted(usable_samples), 2
        ).items()
        for rank, (bssid,), gain, covered in brute_force.greedy_set_cover(
            {ap: set(xy) for ap, xy in group_by_prefix(ap_points, 1).items()}
        )
    ]
    assert_rows_equal(radio.essential_ap_set(spark, any_dir), expected)


def test_new_ap_placement(spark, any_dir):
    sql = f"WITH $samples, $points SELECT site_id, x, y, best FROM points WHERE ssid = '{HOME_NETWORK}'"
    expected = []
    for site, points in group_by_prefix(collect_sorted(query(any_dir, sql)), 1).items():
        weak_points = {(x, y) for x, y, best in points if best < 60}
        coverage_by_candidate = {
            (x, y): {point for point in weak_points if math.dist((x, y), point) <= 3}
            for x, y, _ in points
        }
        placements = brute_force.greedy_set_cover(coverage_by_candidate)
        expected += [
            (*site, rank, *position, gain, len(weak_points) - covered)
            for rank, position, gain, covered in placements
        ]
    assert_rows_equal(radio.new_ap_placement(spark, any_dir), expected)


def test_channel_plan_is_locally_optimal(spark, any_dir):
    plan = radio.channel_plan(spark, any_dir).toArrow()
    low_band_sql = """
        WITH $samples SELECT site_id, ssid, bssid, last(channel ORDER BY logged_at, sample_id) AS old_channel
        FROM samples WHERE channel IS NOT NULL GROUP BY ALL HAVING regexp_full_match(old_channel, '[1-9]|1[0-4]')"""
    assert_rows_equal(plan.select(range(4)), query(any_dir, low_band_sql))
    in_range_sql = "WITH $samples, $spots SELECT site_id, ssid, bssid, x, y FROM spots WHERE best >= 40"
    points_by_ap = group_by_prefix(collect_sorted(query(any_dir, in_range_sql)), 3)
    for network, access_points in group_by_prefix(collect_sorted(plan), 2).items():
        for bssid, _, total_overlap, channel, remaining_overlap in access_points:
            costs = {"1": 0, "6": 0, "11": 0}
            for other_bssid, _, _, other_channel, _ in access_points:
                if other_bssid != bssid:
                    costs[other_channel] += len(
                        set(points_by_ap[*network, bssid])
                        & set(points_by_ap[*network, other_bssid])
                    )
            assert (total_overlap, remaining_overlap, remaining_overlap) == (
                sum(costs.values()),
                costs[channel],
                min(costs.values()),
            )


def test_approx_distinct_aps_is_within_tolerance(spark, any_dir):
    exact_sql = """
        WITH $samples,
        heard AS (
            SELECT coalesce(campus, '(unknown)') AS place,
                   strftime(make_timestamp(epoch_us(logged_at)), '%Y-%m') AS month, bssid
            FROM samples LEFT JOIN sites USING (site_id))
        SELECT coalesce(place, '(all)'), coalesce(month, '(all)'), count(*), count(DISTINCT bssid)
        FROM heard GROUP BY CUBE (place, month)"""
    estimates = collect_sorted(trends.approx_distinct_aps(spark, any_dir))
    for (*row, estimate), (*expected_row, exact_count) in zip(
        estimates, collect_sorted(query(any_dir, exact_sql)), strict=True
    ):
        assert row == expected_row and abs(estimate - exact_count) <= max(
            1, 0.05 * exact_count
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    signals = group_by_prefix(
        collect_sorted(
            query(any_dir, "WITH $records SELECT ssid, signal FROM records")
        ),
        1,
    )
    estimates = collect_sorted(trends.approx_signal_quantiles(spark, any_dir))
    assert [row[:2] for row in estimates] == [
        (*ssid, len(values)) for ssid, values in signals.items()
    ]
    for ssid, count, *quantiles in estimates:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            lower_rank = bisect_left(signals[ssid,], (value,))
            upper_rank = bisect_right(signals[ssid,], (value,))
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.01) * count + 1
                and upper_rank >= (probability - 0.01) * count - 1
            )
