"""Tests for the single-task and distributed access point location search."""

import math

from floorwave.models.propagation import locate_access_points, with_residuals
from floorwave.operators.points import aggregate_mean_signal
from floorwave.settings import ACCESS_POINT_KEY
from tests.support import assert_rows_equal, sum_plan_metric, make_samples_df


def make_noisy_points(spark, *floor_sizes: tuple[int, int]):
    rows = [
        {
            "site_id": site,
            "x": x,
            "y": y,
            "signal_avg": 90 - 9 * math.hypot(x - 2.3, y + 0.6) + (x * 7 + y * 3) % 5,
        }
        for site, (width, height) in enumerate(floor_sizes)
        for x in range(width)
        for y in range(height)
    ]
    return aggregate_mean_signal(make_samples_df(spark, rows), ACCESS_POINT_KEY)


def test_residuals_do_not_stage_positions_whose_candidates_could_be_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("floorwave.runtime.shared_folder", lambda _: str(tmp_path))
    points = make_noisy_points(spark, (5, 5), (4, 3))
    residuals = with_residuals(points, locate_access_points(points))
    assert_rows_equal(residuals.groupBy("site_id").sum("residual"), [(0, 0), (1, 0)])
    assert not list(tmp_path.iterdir())


def test_distributed_search_matches_single_task_search(spark):
    points = make_noisy_points(spark, (5, 5), (12, 1), (3, 3), (2, 3), (70, 60))
    single_task_result = locate_access_points(points).toArrow()
    assert sorted(single_task_result["point_count"].to_pylist()) == [9, 12, 25, 4200]
    assert_rows_equal(
        locate_access_points(points, task_points=10), single_task_result, tolerance=1e-7
    )


def test_shuffle_volume_is_independent_of_pass_count(spark):
    for passes in 1, 7:
        located = locate_access_points(make_noisy_points(spark, (5, 5), (4, 3)), passes)
        assert len(located.collect()) == 2
        assert (
            sum_plan_metric(located, "ShuffleExchangeExec", "shuffleRecordsWritten")
            == 2 * 37
        )
