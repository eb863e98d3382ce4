"""Tests for aggregating samples into heatmap layer points."""

from floorwave.surfaces.layers import (
    COMBINE_MODES,
    AP_LAYER_KIND,
    aggregate_layer_points,
)
from tests.support import sum_plan_metric, make_samples_df


def test_samples_are_aggregated_before_exploding_by_layer_kind(spark):
    rows = [
        {"bssid": bssid, "signal_avg": signal}
        for bssid, signal in [("a", 10), ("a", 30), ("b", 80)] * 10
    ]
    points = aggregate_layer_points(
        make_samples_df(spark, rows), AP_LAYER_KIND, *COMBINE_MODES
    ).select("layer_kind", "bssid", "z")
    assert sorted(points.collect()) == [
        ("ap", "a", 20),
        ("ap", "b", 80),
        ("max", "", 80),
        ("mean", "", 40),
    ]
    assert sum_plan_metric(points, "GenerateExec", "numOutputRows") == 2
