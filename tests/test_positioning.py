"""Tests for matching visits against the reference points of a radio map."""

from floorwave.models.positioning import locate_visits, build_radio_map
from tests.support import assert_rows_equal, sum_plan_metric, make_samples_df


def test_visit_joins_each_reference_point_once_regardless_of_shared_ap_count(spark):
    def make_visit_rows(x: int, y: int) -> list[dict]:
        visit = {"visit_id": 3 * x + y, "x": x, "y": y}
        return [
            visit
            | {"bssid": f"ap{ap_index}", "signal_avg": 30 + 9 * x + 3 * y + ap_index}
            for ap_index in range(30)
        ]

    samples = make_samples_df(
        spark,
        [row for x in range(3) for y in range(3) for row in make_visit_rows(x, y)],
    )
    located = locate_visits(samples, build_radio_map(samples), ["visit_id"])
    assert {visit_id: (round(x), round(y)) for visit_id, x, y in located.collect()} == {
        n: divmod(n, 3) for n in range(9)
    }
    assert 81 <= sum_plan_metric(located, "SortMergeJoinExec", "numOutputRows") < 2 * 81


def test_reference_point_without_shared_access_point_is_not_a_candidate(spark):
    matching_row = {"ssid": "bc", "bssid": "a"}
    colliding_key_row = {"ssid": "c", "bssid": "ab", "x": 2}
    located = locate_visits(
        make_samples_df(spark, [matching_row]),
        build_radio_map(make_samples_df(spark, [matching_row, colliding_key_row])),
        ["visit_id"],
    )
    assert_rows_equal(located, [(1, 1, 1)])
