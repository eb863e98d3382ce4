"""Tests for the models: held-out accuracy, absence of data leakage, and recovery of synthetic ground truth."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr

from floorwave.models.forecast import forecast_weak_points
from floorwave.models.obstacles import infer_obstacles
from floorwave.models.positioning import evaluate_positioning
from floorwave.models.prediction import held_out_predictions
from floorwave.models.profiles import cluster_coverage_profiles
from floorwave.models.propagation import locate_access_points
from floorwave.models.scanner_bias import estimate_scanner_bias
from floorwave.models.uncertainty import krige, surface_uncertainty, fit_variograms
from floorwave.operators.points import aggregate_best_signal, aggregate_mean_signal
from floorwave.plans import learning
from floorwave.plans.inputs import load_samples
from floorwave.runtime import stage_table
from floorwave.settings import ACCESS_POINT_KEY, POINT_KEY, AP_POINT_KEY, VISIT_KEY
from tests.support import (
    timestamp_after,
    assert_rows_equal,
    make_df,
    group_by_prefix,
    query,
    collect_sorted,
    make_samples_df,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rms(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def simulate_floor_samples(
    ap_positions: list[tuple],
    width: int,
    height: int,
    loss_fn=lambda ap_position, point: 0,
) -> list[dict]:
    return [
        {
            "bssid": f"ap{ap_index}",
            "visit_id": x * height + y,
            "x": x,
            "y": y,
            "signal_avg": 100
            - 45 * math.log10(1 + math.dist(ap_position, (x, y)))
            - loss_fn(ap_position, (x, y)),
        }
        for ap_index, ap_position in enumerate(ap_positions)
        for x, y in np.ndindex(width, height)
    ]


def test_estimated_ap_locations_fit_better_than_peak_signal_locations(spark, any_dir):
    ap_points = query(any_dir, "WITH $samples, $spots SELECT * EXCLUDE best FROM spots")
    points_by_ap = group_by_prefix(collect_sorted(ap_points), 3)
    rmse_at_peak = {
        row[:3]: row[3]
        for row in collect_sorted(
            learning.path_loss_fit(spark, any_dir), *ACCESS_POINT_KEY, "rmse"
        )
    }
    fits = group_by_prefix(collect_sorted(learning.ap_location_fit(spark, any_dir)), 3)
    assert fits.keys() == rmse_at_peak.keys()
    for ap_key, [(count, est_x, est_y, intercept, slope, rmse)] in fits.items():
        x, y, signal = np.array(points_by_ap[ap_key]).T
        assert count == len(x) and slope <= 0
        assert (
            x.min() - 3 <= est_x <= x.max() + 3 and y.min() - 3 <= est_y <= y.max() + 3
        )
        assert rmse == pytest.approx(
            rms(
                signal
                - intercept
                - slope * np.log10(1 + np.hypot(x - est_x, y - est_y))
            ),
            abs=1e-6,
        )
        assert rmse <= rmse_at_peak[ap_key] + 0.001
    if len(fits) >= 100:
        assert sum(fit[0][-1] for fit in fits.values()) <= 0.9 * sum(
            rmse_at_peak.values()
        )


def test_locates_simulated_access_points_inside_and_outside_survey_grid(spark):
    ap_positions = [(3.4, 2.6), (-1.5, 4.2)]
    located = locate_access_points(
        aggregate_mean_signal(
            make_samples_df(spark, simulate_floor_samples(ap_positions, 8, 6)),
            ACCESS_POINT_KEY,
        )
    )
    for (_, *estimate), ap_position in zip(
        collect_sorted(located, "bssid", "est_x", "est_y"), ap_positions, strict=True
    ):
        assert math.dist(estimate, ap_position) < 0.25


def test_predictions_beat_layer_mean_baseline(spark, any_dir):
    result = learning.signal_prediction(spark, any_dir).toArrow()
    expected_sql = """
        WITH $samples, $spots, split AS (SELECT *, (floor(x) + 2 * floor(y)) % 5 = 0 AS held_out FROM spots)
        SELECT site_id, ssid, bssid, x, y, mean AS actual, avg(mean) FILTER (NOT held_out) OVER layer AS baseline
        FROM split WINDOW layer AS (PARTITION BY site_id, ssid, bssid)
        QUALIFY held_out AND count(*) FILTER (NOT held_out) OVER layer >= 5"""
    assert_rows_equal(result.drop_columns("predicted"), query(any_dir, expected_sql))
    rows = result.to_pandas()
    assert np.isfinite(rows.predicted).all()
    if len(rows) >= 500:
        assert rms(rows.predicted - rows.actual) <= 0.65 * rms(
            rows.baseline - rows.actual
        )


def test_held_out_signals_do_not_leak_into_predictions(spark):
    rows = simulate_floor_samples([(1, 1), (6, 3)], 8, 6)
    perturbed_rows = [
        row | {"signal_avg": 1} if (row["x"] + 2 * row["y"]) % 5 == 0 else row
        for row in rows
    ]
    original_df, perturbed_df = (
        held_out_predictions(make_samples_df(spark, input_rows)).select(
            *AP_POINT_KEY, "predicted"
        )
        for input_rows in (rows, perturbed_rows)
    )
    assert_rows_equal(perturbed_df, original_df.toArrow(), 1e-6)


def test_corrupt_reading_does_not_affect_models_of_other_sites(spark):
    rows = simulate_floor_samples([(1, 1), (6, 3)], 8, 6)
    corrupt_site_rows = [
        row | {"site_id": 2}
        for row in [
            *simulate_floor_samples([(2, 2)], 8, 6),
            rows[1] | {"signal_avg": 1e300},
        ]
    ]
    for model in held_out_predictions, surface_uncertainty:
        expected = model(make_samples_df(spark, rows)).toArrow()
        assert_rows_equal(
            model(make_samples_df(spark, rows + corrupt_site_rows)).where(
                "site_id = 1"
            ),
            expected,
            1e-6,
        )


def test_positioning_beats_site_centroid_baseline(spark, any_dir):
    result = learning.fingerprint_positioning(spark, any_dir).toArrow()
    expected_sql = """
        WITH $samples, $runs,
        visits AS (SELECT DISTINCT site_id, visit_id, x, y, run_no = run_count AS is_test
                   FROM samples NATURAL JOIN runs),
        middles AS (SELECT site_id, avg(x) AS mid_x, avg(y) AS mid_y FROM visits WHERE NOT is_test GROUP BY ALL)
        SELECT site_id, visit_id, x, y, sqrt((x - mid_x) ^ 2 + (y - mid_y) ^ 2) AS baseline_distance
        FROM visits NATURAL JOIN middles WHERE is_test"""
    assert_rows_equal(
        result.select([*VISIT_KEY, "baseline_distance"]), query(any_dir, expected_sql)
    )
    rows = result.to_pandas()
    assert np.allclose(
        rows.miss_distance, np.hypot(rows.est_x - rows.x, rows.est_y - rows.y)
    )
    if len(rows) >= 500:
        assert rows.miss_distance.mean() <= 0.6 * rows.baseline_distance.mean()


def test_held_out_visit_coordinates_do_not_leak_into_positioning(spark):
    training_rows = simulate_floor_samples([(0, 0), (7, 0), (3, 6)], 7, 5)
    mislabelled_rows = [
        row | {"run_id": 2, "logged_at": timestamp_after(99), "x": -50, "y": -50}
        for row in training_rows
    ]
    unseen_ap_row = mislabelled_rows[0] | {"visit_id": 999, "bssid": "new"}
    located = evaluate_positioning(
        make_samples_df(spark, [*training_rows, *mislabelled_rows, unseen_ap_row])
    )
    *matched, unmatched = collect_sorted(located, "visit_id", "est_x", "est_y")
    assert len(matched) == 35 and all(
        math.dist(estimate, divmod(visit_id, 5)) < 0.5
        for visit_id, *estimate in matched
    )
    assert unmatched == (999, 3, 2)


def test_forecasts_beat_base_rate(spark, any_dir):
    result = learning.weak_point_forecast(spark, any_dir).toArrow()
    expected_sql = """
        WITH $samples, $runs
        SELECT site_id, ssid, x, y, count(DISTINCT run_id) - 1 AS history_runs,
               max(signal_avg) FILTER (run_no = run_count) < 60 AS is_weak
        FROM samples NATURAL JOIN runs GROUP BY ALL HAVING is_weak IS NOT NULL AND history_runs > 0"""
    assert_rows_equal(result.drop_columns("weak_chance"), query(any_dir, expected_sql))
    rows = result.to_pandas()
    assert rows.weak_chance.between(0, 1).all()
    if len(rows) >= 500:
        assert rms(rows.weak_chance - rows.is_weak) ** 2 <= 0.6 * rows.is_weak.var(
            ddof=0
        )


@pytest.mark.parametrize("runs", [2, 4])
def test_last_run_does_not_leak_into_forecasts(spark, runs):
    rng = random.Random(10)
    rows = [
        {"run_id": run, "x": x, "signal_avg": rng.gauss(40 + x, 4)}
        for run in range(runs)
        for x in range(40)
    ]
    perturbed_rows = [
        row | {"signal_avg": 99} if row["run_id"] == runs - 1 else row for row in rows
    ]
    original_df, perturbed_df = (
        forecast_weak_points(make_samples_df(spark, input_rows)).select(
            "x", "weak_chance"
        )
        for input_rows in (rows, perturbed_rows)
    )
    probabilities = collect_sorted(original_df)
    assert_rows_equal(perturbed_df, probabilities, 1e-6)
    assert probabilities[0][1] > 0.9 and probabilities[-1][1] < 0.1


def test_clusters_converge_with_low_inertia(spark, any_dir):
    result = learning.coverage_profile_clusters(spark, any_dir).toArrow()
    levels = ["excellent", "good", "fair", "weak", "poor"]
    shares_sql = ", ".join(
        f"avg((lower($level(signal_avg)) = '{level}')::INTEGER) AS {level}"
        for level in levels
    )
    expected = query(
        any_dir,
        f"WITH $samples SELECT site_id, ssid, {shares_sql} FROM samples GROUP BY ALL",
    )
    assert_rows_equal(result.drop_columns("cluster_no"), expected)
    rows = result.to_pandas()
    centroids = rows.groupby("cluster_no")[levels].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((rows[levels].to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        2
    )
    assigned_sq_distances = sq_distances[np.arange(len(rows)), rows.cluster_no]
    assert (assigned_sq_distances <= sq_distances.min(1) + 1e-12).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.6 * rows[levels].var(ddof=0).sum() * len(
        rows
    )


@pytest.mark.parametrize("signals", [[95], [95, 10], [95] * 300 + [80, 65, 10]])
def test_cluster_count_matches_distinct_profile_count(spark, signals):
    rows = [
        {"site_id": site, "signal_avg": signal} for site, signal in enumerate(signals)
    ]
    clusters = (
        cluster_coverage_profiles(make_samples_df(spark, rows))
        .select("cluster_no")
        .distinct()
    )
    assert_rows_equal(
        clusters, [(cluster_no,) for cluster_no in range(len(set(signals)))]
    )


def test_scanner_bias_matches_least_squares_solution(spark, any_dir):
    joined_sql = "WITH $samples SELECT samples.*, scanner_model FROM samples JOIN survey_runs USING (run_id)"
    rows = query(any_dir, f"{joined_sql} WHERE scanner_model <> ''").to_pandas()
    design = pd.get_dummies(rows.scanner_model, dtype=float).assign(
        signal=rows.signal_avg
    )
    centred = design - design.groupby([rows[name] for name in AP_POINT_KEY]).transform(
        "mean"
    )
    biases = np.linalg.lstsq(
        centred.drop(columns="signal"), centred.signal, rcond=1e-9
    )[0]
    expected = [
        (model, len(model_rows), model_rows.run_id.nunique(), bias)
        for (model, model_rows), bias in zip(rows.groupby("scanner_model"), biases)
    ]
    assert_rows_equal(learning.scanner_bias_fit(spark, any_dir), expected, 6e-7)


@pytest.mark.parametrize("direct_models", [100, 2])
def test_scanner_biases_sum_to_zero_per_connected_component(spark, direct_models):
    biases = {"a": 3, "b": -1, "c": -2, "d": 1.5, "e": -1.5, "alone": 0}
    models_per_point = ["ab", "bc", "abb", "de", ["alone"], "c"]
    runs = make_df(spark, "survey_runs", [{"scanner_model": model} for model in biases])
    rows = [
        {
            "run_id": list(biases).index(model) + 1,
            "x": x,
            "signal_avg": 40 + 7 * x + biases[model],
        }
        for x, models in enumerate(models_per_point)
        for model in models
    ]
    fit = estimate_scanner_bias(make_samples_df(spark, rows), runs, direct_models)
    assert_rows_equal(fit.select("scanner_model", "bias"), biases.items())


def test_kriging_is_accurate_and_calibrated_on_held_out_points(spark, data_dir):
    points = aggregate_best_signal(load_samples(spark, data_dir))
    is_held_out = expr("pmod(floor(x) + 2 * floor(y), 5) = 0")
    training = points.where(~is_held_out)
    held_out = points.where(is_held_out)
    means = training.groupBy("site_id", "ssid").agg(
        avg("best_signal").alias("baseline")
    )
    rows = to_pandas(
        krige(training, held_out, fit_variograms(training))
        .join(held_out, list(POINT_KEY))
        .join(means, ["site_id", "ssid"])
    )
    errors = rows.predicted - rows.best_signal
    assert len(rows) > 500 and rms(errors) < 0.6 * rms(rows.baseline - rows.best_signal)
    assert 0.9 < (errors.abs() <= 1.96 * rows.uncertainty).mean() < 0.995
    assert np.corrcoef(errors.abs(), rows.uncertainty)[0, 1] > 0.1


def test_unsurveyed_gap_has_highest_uncertainty_and_is_proposed_first(spark):
    gap_cells = {(x, y) for x in (6, 7, 8) for y in (3, 4, 5)}
    rows = [
        {
            "x": x,
            "y": y,
            "signal_avg": 60 + 15 * math.sin((x - 7) / 2) + 9 * math.sin((y - 4) / 1.5),
        }
        for x, y in np.ndindex(12, 9)
    ]
    cells, fully_surveyed_cells = (
        to_pandas(surface_uncertainty(make_samples_df(spark, input_rows))).set_index(
            ["x", "y"]
        )
        for input_rows in (
            [row for row in rows if (row["x"], row["y"]) not in gap_cells],
            rows,
        )
    )
    assert len(cells) == 12 * 9 and set(cells.index[~cells.is_surveyed]) == gap_cells
    assert cells.uncertainty.idxmax() == cells.survey_next.idxmin() == (7, 4)
    assert set(cells.survey_next.dropna().index) <= gap_cells
    proposed = list(fully_surveyed_cells.survey_next.dropna().sort_values().index)
    assert (
        len(proposed) == 3
        and min(math.dist(proposed[n], proposed[n - 1]) for n in range(3)) > 1.5
    )


def test_every_network_is_mapped_and_centre_of_wide_gap_is_proposed_first(spark):
    floor_rows = simulate_floor_samples([(3, 4)], 25, 25)
    rows_with_gap = [
        row for row in floor_rows if max(abs(row["x"] - 12), abs(row["y"] - 13)) > 5
    ]
    corrupt_network_rows = [
        row | {"ssid": "garbled"}
        for row in [*rows_with_gap[1:], rows_with_gap[0] | {"signal_avg": 1e300}]
    ]
    edge_case_rows = [
        {"ssid": "heard once", "x": 0.4},
        rows_with_gap[0] | {"x": 1000, "y": 0},
    ]
    cells = to_pandas(
        surface_uncertainty(
            make_samples_df(
                spark, rows_with_gap + corrupt_network_rows + edge_case_rows
            )
        )
    )
    assert dict(zip(cells.ssid, cells.variogram)) == {
        "net": "own",
        "garbled": "own",
        "heard once": "pooled",
    }
    assert np.isfinite(cells[["predicted", "uncertainty"]]).all(axis=None)
    net_cells = cells[cells.ssid == "net"].set_index(["x", "y"])
    assert set(np.ndindex(25, 25)) <= set(net_cells.index) and len(net_cells) < 700
    assert (
        net_cells.survey_next.idxmin() == (12, 13)
        and net_cells.uncertainty[12, 13] == net_cells.uncertainty.max()
    )
    assert not net_cells.dropna().is_surveyed.any()


@pytest.mark.parametrize("side", [25, 200])
def test_models_stay_accurate_on_large_floor_with_outlier_position(spark, side):
    rng = random.Random(16)
    ap_positions = [
        (side * x, side * y) for x, y in [(0.11, 0.17), (0.83, 0.23), (0.47, 0.93)]
    ]
    first_run, second_run = (
        simulate_floor_samples(ap_positions, side, side, lambda *_: rng.gauss(0, 1))
        for _ in range(2)
    )
    outlier_rows = [
        {
            "bssid": f"ap{ap_index}",
            "x": 1000,
            "y": 1000,
            "signal_avg": 100 - 45 * math.log10(1 + distance),
        }
        for ap_index, distance in enumerate(
            math.dist(ap_position, (1000, 1000)) for ap_position in ap_positions
        )
    ]
    second_run = [
        row | {"run_id": 2, "logged_at": timestamp_after(99)} for row in second_run
    ]
    samples = stage_table(make_samples_df(spark, first_run + outlier_rows + second_run))

    located = collect_sorted(
        locate_access_points(aggregate_mean_signal(samples, ACCESS_POINT_KEY)),
        "bssid",
        "est_x",
        "est_y",
        "rmse",
    )
    assert all(
        math.dist(estimate, ap_position) < 0.25 and rmse < 0.8
        for (_, *estimate, rmse), ap_position in zip(located, ap_positions)
    )
    visits = to_pandas(evaluate_positioning(samples))
    assert (
        len(visits) == side**2
        and visits.miss_distance.mean() < 0.15 * visits.baseline_distance.mean()
    )
    points = to_pandas(held_out_predictions(samples)).query("x < 1000")
    assert rms(points.predicted - points.actual) < 0.15 * rms(
        points.baseline - points.actual
    )


def test_predictions_are_sensitive_to_small_shift_in_training_position(spark):
    rows = simulate_floor_samples([(1, 1), (6, 3)], 8, 6)
    shifted_rows = [
        row | {"x": 1.1} if (row["x"], row["y"]) == (1, 1) else row for row in rows
    ]
    before, after = (
        collect_sorted(
            held_out_predictions(make_samples_df(spark, input_rows)),
            *AP_POINT_KEY,
            "predicted",
        )
        for input_rows in (rows, shifted_rows)
    )
    assert (
        0.01
        < max(abs(old[-1] - new[-1]) for old, new in zip(before, after, strict=True))
        < 2
    )


def test_detects_simulated_wall_and_shielded_room_but_nothing_on_open_floor(spark):
    rng = random.Random(11)
    ap_positions = [(1, 1), (2, 9), (4, 4), (9, 2), (14, 1), (14, 10), (8, 10)]

    def wall_loss(ap_position: tuple, point: tuple) -> float:
        return 12 * ((ap_position[0] < 6.5) != (point[0] < 6.5)) + rng.gauss(0, 1.5)

    def room_loss(_: tuple, point: tuple) -> float:
        return 18 * (point[0] in (11, 12) and point[1] in (5, 6, 7)) + rng.gauss(0, 1.5)

    loss_fn_by_site = {1: wall_loss, 2: room_loss, 3: lambda *_: rng.gauss(0, 1.5)}
    rows = [
        row | {"site_id": site}
        for site, loss_fn in loss_fn_by_site.items()
        for row in simulate_floor_samples(ap_positions, 16, 12, loss_fn)
    ]
    rows += [
        row | {"x": 1000, "y": 1000, "signal_avg": -41}
        for row in rows
        if (row["x"], row["y"]) == (0, 0)
    ]
    obstacles = infer_obstacles(make_samples_df(spark, rows)).select(
        "site_id", "kind", "x_from", "y_from", "x_to", "y_to", "loss"
    )
    by_kind = group_by_prefix(collect_sorted(obstacles), 2)
    assert by_kind[1, "wall"] == [(6.5, -0.5, 6.5, 11.5, pytest.approx(12, abs=2))]
    assert by_kind[2, "shielded_area"] == [
        (10.5, 4.5, 12.5, 7.5, pytest.approx(18, abs=2))
    ]
    assert (
        not by_kind[1, "shielded_area"]
        and not by_kind[3, "wall"]
        and not by_kind[3, "shielded_area"]
    )
