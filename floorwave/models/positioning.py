"""Estimate a scanner's position by Wi-Fi fingerprinting.

A visit's strongest access points and their binned signal levels are matched against those of the training
locations, which gives an initial estimate regardless of floor size. Candidate locations near that estimate
are then scored against all of the visit's readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from floorwave.algorithms.neighbours import join_nearby
from floorwave.algorithms.ordering import top_n_per_group
from floorwave.functions.geometry import distance
from floorwave.operators.history import get_latest_runs
from floorwave.runtime import (
    join_hot,
    materialize,
    alias_columns,
    with_columns_no_pushdown,
)
from floorwave.settings import (
    ACCESS_POINT_KEY,
    POSITION_KEY,
    RUN_KEY,
    SITE_KEY,
    AP_POINT_KEY,
    VISIT_KEY,
    Keys,
)

# Number of strongest access points, and the signal bin width, used for the initial estimate.
TOP_K_ACCESS_POINTS = 3
SIGNAL_BIN_WIDTH = 4
# Number of best-matching locations whose weighted mean is the final estimate.
TOP_K_LOCATIONS = 3

# Signal level imputed for an access point that is not detected at a location.
MISSING_SIGNAL_LEVEL = 20


def build_radio_map(samples: DataFrame) -> DataFrame:
    """Return the mean ``signal`` of each access point at each surveyed location."""
    return samples.groupBy(*AP_POINT_KEY).agg(*alias_columns(signal="avg(signal_avg)"))


def locate_visits(
    samples: DataFrame, radio_map: DataFrame, visit_key: Keys, radius: float = 5
) -> DataFrame:
    """Estimate ``est_x``, ``est_y`` for each visit that detects an access point in the radio map.

    Locations within ``radius`` of the initial estimate are ranked by the sum of squared signal differences
    over the access points that the visit detects. The ``visit_key`` columns are used only to identify visits.
    """
    radio_map = materialize(radio_map)
    readings = samples.groupBy(
        *ACCESS_POINT_KEY, struct(*visit_key).alias("visit")
    ).agg(*alias_columns(signal="avg(signal_avg)"))
    matched_readings = materialize(
        join_hot(
            readings, radio_map.select(*ACCESS_POINT_KEY).distinct(), ACCESS_POINT_KEY
        )
    )
    initial_positions = materialize(
        _estimate_initial_positions(matched_readings, radio_map)
    )
    baseline_errors = matched_readings.groupBy("visit").agg(
        *alias_columns(if_all_silent=f"sum(pow(signal - {MISSING_SIGNAL_LEVEL}, 2))")
    )
    candidates = _score_candidate_locations(
        matched_readings, initial_positions, radio_map, radius
    )
    refined_positions = (
        top_n_per_group(
            candidates,
            ["visit"],
            [expr("-rint(saving * 1e6)"), "near_x", "near_y"],
            TOP_K_LOCATIONS,
        )
        .join(baseline_errors, "visit")
        .withColumn(
            "weight", expr("1 / (1 + least(greatest(if_all_silent - saving, 0), 1e12))")
        )
        .groupBy("visit")
        .agg(
            *alias_columns(
                est_x="sum(weight * near_x) / sum(weight)",
                est_y="sum(weight * near_y) / sum(weight)",
            )
        )
    )
    estimate_cols = alias_columns(
        est_x="coalesce(est_x, x)", est_y="coalesce(est_y, y)"
    )
    return initial_positions.join(refined_positions, "visit", "left").select(
        "visit.*", *estimate_cols
    )


def evaluate_positioning(samples: DataFrame) -> DataFrame:
    """Locate the visits in each site's latest run using its earlier runs, and measure the positioning error.

    The baseline is the mean training position. It is also the fallback for visits with no known access point.
    """
    visits = materialize(
        samples.groupBy(*VISIT_KEY, "run_id").agg(
            *alias_columns(logged_at="min(logged_at)")
        )
    )
    latest_runs = materialize(get_latest_runs(visits, 1))

    def split_train_test(df: DataFrame) -> list[DataFrame]:
        return [
            join_hot(df, latest_runs, RUN_KEY, how)
            for how in ("left_anti", "left_semi")
        ]

    train_df, test_df = split_train_test(samples)
    train_visits, test_visits = (
        split_df.select(*VISIT_KEY).distinct() for split_df in split_train_test(visits)
    )
    centroids = train_visits.groupBy(*SITE_KEY).agg(
        *alias_columns(mid_x="avg(x)", mid_y="avg(y)")
    )
    return (
        join_hot(test_visits, centroids, SITE_KEY)
        .join(
            locate_visits(test_df, build_radio_map(train_df), VISIT_KEY),
            list(VISIT_KEY),
            "left",
        )
        .withColumns(
            {f"est_{axis}": coalesce(f"est_{axis}", f"mid_{axis}") for axis in "xy"}
        )
        .withColumn("miss_distance", distance("x", "y", "est_x", "est_y"))
        .withColumn("baseline_distance", distance("x", "y", "mid_x", "mid_y"))
        .drop("mid_x", "mid_y")
    )


def _score_candidate_locations(
    readings: DataFrame,
    initial_positions: DataFrame,
    radio_map: DataFrame,
    radius: float,
) -> DataFrame:
    """Score the locations near each visit's initial estimate that share an access point with the visit.

    ``saving`` is the reduction in squared error relative to a location that detects no access points. Readings
    are collected into one row per visit and per location before the join, so the pairs need no aggregation.
    """
    # The length prefix prevents collisions between concatenated (bssid, ssid) pairs.
    entries = "sort_array(collect_list(struct(concat(length(bssid), ':', bssid, ssid) AS ap, signal)))"
    visits = (
        readings.groupBy(*SITE_KEY, "visit")
        .agg(*alias_columns(heard=entries))
        .join(initial_positions, "visit")
    )
    locations = radio_map.dropna(subset=list(ACCESS_POINT_KEY)).groupBy(*POSITION_KEY)
    pairs = join_nearby(
        materialize(visits),
        locations.agg(*alias_columns(expected=f"map_from_entries({entries})")),
        SITE_KEY,
        radius,
    )
    error_reductions = f"transform(heard, one -> pow(one.signal - {MISSING_SIGNAL_LEVEL}, 2) - pow(one.signal - expected[one.ap], 2))"
    total_reduction = expr(
        f"aggregate({error_reductions}, double(NULL), (total, part) -> coalesce(total + part, total, part))"
    )
    return (
        with_columns_no_pushdown(pairs, saving=total_reduction)
        .where("saving IS NOT NULL")
        .select("visit", "near_x", "near_y", "saving")
    )


def _estimate_initial_positions(readings: DataFrame, radio_map: DataFrame) -> DataFrame:
    """Return, per visit, the median ``x``, ``y`` of the locations with the longest matching fingerprint prefix.

    If the visit's strongest access point is not the strongest at any location, fall back to where its signal peaks.
    """
    medians = alias_columns(
        x="percentile_approx(x, 0.5)", y="percentile_approx(y, 0.5)"
    )
    prefix_positions = (
        _build_fingerprint_keys(radio_map, POSITION_KEY)
        .where("detail > 1")
        .groupBy(*SITE_KEY, "description")
        .agg(*medians)
    )
    peaks = radio_map.groupBy(*ACCESS_POINT_KEY).agg(
        *alias_columns(peak="max(struct(rint(signal * 1e9), x, y))")
    )
    peak_positions = peaks.select(
        *SITE_KEY,
        *alias_columns(description="xxhash64(array(xxhash64(ssid, bssid)))"),
        "peak.x",
        "peak.y",
    )
    matches = join_hot(
        _build_fingerprint_keys(readings, [*SITE_KEY, "visit"]),
        prefix_positions.unionByName(peak_positions),
        [*SITE_KEY, "description"],
    )
    return matches.groupBy("visit").agg(
        *alias_columns(x="max_by(x, detail)", y="max_by(y, detail)")
    )


def _build_fingerprint_keys(readings: DataFrame, group_cols: Keys) -> DataFrame:
    """Hash every prefix of each group's fingerprint: the ID, rank and signal bin of its top access points, in rank order."""
    strongest = top_n_per_group(
        readings,
        group_cols,
        [expr("-rint(signal * 1e9)"), "ssid", "bssid"],
        TOP_K_ACCESS_POINTS,
    )
    ap_features = f"array(xxhash64(ssid, bssid), rank_no, xxhash64(rint(signal / {SIGNAL_BIN_WIDTH} + 1e-9)))"
    fingerprint = f"flatten(sort_array(collect_list(struct(rank_no, {ap_features} AS facts))).facts)"
    return (
        strongest.groupBy(*group_cols)
        .agg(*alias_columns(facts=fingerprint))
        .select("*", *alias_columns(detail="explode(sequence(1, size(facts)))"))
        .select(
            *group_cols,
            "detail",
            *alias_columns(description="xxhash64(slice(facts, 1, detail))"),
        )
    )
