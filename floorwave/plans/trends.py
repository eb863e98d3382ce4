"""Trend analysis jobs and estate-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from floorwave.operators import history, sketches
from floorwave.plans.inputs import load_samples
from floorwave.settings import DEFAULT_THRESHOLDS, Thresholds
from floorwave.sources.tables import read_table


def resurvey_changes(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report where coverage improved or degraded between each site's last two runs."""
    return history.compare_latest_runs(load_samples(spark, data_dir), thresholds)


def coverage_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute monthly coverage metrics per site and network."""
    return history.compute_coverage_trend(
        load_samples(spark, data_dir, network), thresholds
    )


def persistent_weak_points(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the points that have stayed weak over their latest runs, as opposed to one-off readings."""
    return history.find_persistent_weak_points(
        load_samples(spark, data_dir), thresholds
    )


def pooled_stability(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Decompose the signal variance at each revisited spot into within-visit noise and between-visit drift."""
    return history.compute_pooled_stability(load_samples(spark, data_dir, network))


def ap_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the access points that appeared or disappeared between consecutive runs of a site."""
    return history.detect_ap_churn(load_samples(spark, data_dir))


def ap_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the time intervals that each access point spent on each channel."""
    return history.build_channel_history(load_samples(spark, data_dir))


def approx_distinct_aps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct access points detected per campus and month, with totals."""
    sites = read_table(spark, data_dir, "sites")
    return sketches.estimate_distinct_aps(
        sketches.build_ap_sketches(load_samples(spark, data_dir), sites)
    )


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of each network's raw signal."""
    return sketches.estimate_signal_quantiles(
        read_table(spark, data_dir, "scan_records")
    )


def approx_frequent_networks(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent SSIDs (heavy hitters) in the scan records."""
    return sketches.find_frequent_networks(
        read_table(spark, data_dir, "scan_records"), min_share
    )
