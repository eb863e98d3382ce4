"""Detect problem points: weak coverage, blind spots, unstable or missing signal, and spatial outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from floorwave.algorithms.neighbours import join_nearby
from floorwave.algorithms.ordering import top_n_per_group, with_rank
from floorwave.functions.coverage import NORMAL, area_type, is_unstable
from floorwave.functions.numbers import round_for_comparison
from floorwave.operators.points import aggregate_best_signal, aggregate_point_signals
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    POSITION_KEY,
    POINT_KEY,
    SITE_KEY,
    Keys,
    Thresholds,
)


def blind_spots(
    points: DataFrame,
    by: Keys = NETWORK_KEY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the point rollup rows whose best signal is weak or blind, ranked weakest first."""
    classified = _select_finding_columns(points, by).withColumn(
        "area_type", area_type(col("signal_avg"), thresholds)
    )
    return with_rank(
        classified.where(col("area_type") != NORMAL), by, ["signal_avg", "x", "y"]
    )


def unstable_areas(
    points: DataFrame,
    by: Keys = NETWORK_KEY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the point rollup rows whose signal standard deviation exceeds the threshold, ranked highest first."""
    unstable = _select_finding_columns(points, by).where(
        is_unstable("signal_std", thresholds)
    )
    return with_rank(unstable, by, [-round_for_comparison("signal_std"), "x", "y"])


def find_worst_points(samples: DataFrame, count: int = 10) -> DataFrame:
    """Return two rankings per SSID across all sites: its ``weakest`` and its most ``unstable`` points."""
    scores = (
        aggregate_point_signals(samples)
        .withColumnsRenamed({"best_signal": "weakest", "mean_std": "unstable"})
        .unpivot(list(POINT_KEY), ["weakest", "unstable"], "list_name", "score")
        .where("score IS NOT NULL")
    )
    sort_key = round_for_comparison("score") * expr("if(list_name = 'weakest', 1, -1)")
    ranked = top_n_per_group(
        scores, ["ssid", "list_name"], [sort_key, *POSITION_KEY], count
    )
    return ranked.select("ssid", "list_name", "rank_no", *POSITION_KEY, "score")


def find_no_signal_points(samples: DataFrame) -> DataFrame:
    """Return the positions with no signal from a network that covers at least half of its site.

    Such a network is missing from no more positions than it covers, so joining it to every position of
    its site at most doubles the number of points.
    """
    points = materialize(aggregate_best_signal(samples))
    positions = points.groupBy(*POSITION_KEY).agg(
        *alias_columns(
            networks_heard="count(*)",
            best_other_ssid="min_by(ssid, struct(-best_signal, ssid))",
            best_other_signal="max(best_signal)",
        )
    )
    site_sizes = points.groupBy("site_id").agg(
        *alias_columns(site_places="count(DISTINCT x, y)")
    )
    expected_networks = join_hot(
        points.groupBy(*NETWORK_KEY).count(), site_sizes, SITE_KEY
    ).where("2 * count >= site_places")
    missing_points = join_hot(positions, expected_networks, SITE_KEY).join(
        points, list(POINT_KEY), "left_anti"
    )
    return missing_points.select(
        *POINT_KEY, "networks_heard", "best_other_ssid", "best_other_signal"
    )


def find_spatial_outliers(
    samples: DataFrame, tolerance: float = 20, min_neighbours: int = 3
) -> DataFrame:
    """Return the points whose signal differs from their neighbours' median by more than ``tolerance``.

    Neighbours are the network's other points whose x and y each differ by at most 1.
    """
    points = materialize(aggregate_best_signal(samples))
    return (
        join_nearby(
            points,
            points.withColumnRenamed("best_signal", "near_signal"),
            NETWORK_KEY,
            reach=1,
            square=True,
        )
        .where("x != near_x OR y != near_y")
        .groupBy(*POINT_KEY, "best_signal")
        .agg(
            *alias_columns(
                neighbour_count="count(*)", neighbour_median="median(near_signal)"
            )
        )
        .where(col("neighbour_count") >= min_neighbours)
        .where(round_for_comparison("abs(best_signal - neighbour_median)") > tolerance)
    )


def _select_finding_columns(points: DataFrame, by: Keys) -> DataFrame:
    return points.select(
        *by,
        "x",
        "y",
        *alias_columns(signal_avg="best_signal", signal_std="mean_std"),
        "ap_count"
    )
