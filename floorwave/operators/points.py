"""Aggregate samples by survey point.

Nearly every analysis starts with one of these aggregations. They use map-side partial aggregation, so a
repeatedly surveyed site is reduced to its points before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from floorwave.functions.coverage import is_unstable
from floorwave.runtime import alias_columns
from floorwave.settings import DEFAULT_THRESHOLDS, NETWORK_KEY, Keys, Thresholds


def aggregate_point_signals(
    samples: DataFrame, by: Keys = NETWORK_KEY, **extra_aggs: Column | str
) -> DataFrame:
    """Compute ``best_signal``, ``mean_signal``, ``mean_std`` and any extra aggregates per group and position."""
    return samples.groupBy(*by, "x", "y").agg(
        *alias_columns(
            best_signal="max(signal_avg)",
            mean_signal="avg(signal_avg)",
            mean_std="avg(signal_std)",
            **extra_aggs
        )
    )


def aggregate_best_signal(samples: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Compute only ``best_signal`` per group and position."""
    return samples.groupBy(*by, "x", "y").agg(
        *alias_columns(best_signal="max(signal_avg)")
    )


def aggregate_mean_signal(samples: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Compute only ``mean_signal`` per group and position."""
    return samples.groupBy(*by, "x", "y").agg(
        *alias_columns(mean_signal="avg(signal_avg)")
    )


def build_point_rollup(
    samples: DataFrame, by: Keys = NETWORK_KEY, **extra_aggs: Column | str
) -> DataFrame:
    """Extend :func:`aggregate_point_signals` with the distinct access point count and the sample count."""
    return aggregate_point_signals(
        samples,
        by,
        ap_count="count(DISTINCT bssid)",
        sample_count="count(*)",
        **extra_aggs
    )


def coverage_agg_exprs(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return expressions that summarize :func:`aggregate_point_signals` rows. ``weak_count`` includes blind spots."""
    signal = col("best_signal")
    return alias_columns(
        total_points="count(*)",
        average_signal="avg(best_signal)",
        weak_count=count_if(signal < thresholds.weak),
        blind_count=count_if(signal < thresholds.blind),
        unstable_count=count_if(is_unstable("mean_std", thresholds)),
    )
