"""Coverage jobs over the current sample log: points, access points, findings and chart tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floorwave.functions.coverage import coverage_level
from floorwave.operators import access_points, charts, findings, points
from floorwave.plans.inputs import has_samples, load_samples
from floorwave.runtime import resolve_output_dir
from floorwave.settings import DEFAULT_THRESHOLDS, NETWORK_KEY, SITE_KEY, Thresholds
from floorwave.sources.results import write_csv
from floorwave.sources.tables import LOG_COLUMNS


def clean_samples(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Drop incomplete samples and add a ``coverage_level`` column."""
    level = coverage_level(col("signal_avg")).alias("coverage_level")
    return load_samples(spark, data_dir, network).select(
        "sample_id", "site_id", *LOG_COLUMNS, level
    )


def ap_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Summarise each site's access points, strongest first within each network, and write the result as CSV."""
    samples = load_samples(spark, data_dir, network)
    return _write_ranked(
        access_points.ap_summary(access_points.compute_ap_stats(samples)),
        samples,
        output,
        "ap_summary",
    )


def blind_spots(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find the points where a network's best signal is weak or blind, and write them as CSV."""
    samples = load_samples(spark, data_dir, network)
    weak_points = findings.blind_spots(
        points.build_point_rollup(samples), NETWORK_KEY, thresholds
    )
    return _write_ranked(weak_points, samples, output, "blind_spots")


def unstable_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find the points where a network's signal varies too much between scans, and write them as CSV."""
    samples = load_samples(spark, data_dir, network)
    unstable_points = findings.unstable_areas(
        points.build_point_rollup(samples), NETWORK_KEY, thresholds
    )
    return _write_ranked(unstable_points, samples, output, "unstable_areas")


def bssid_summary(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Summarise each access point across all sites, without rounding."""
    return access_points.summarise_bssids(load_samples(spark, data_dir, network))


def ap_comparison(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Rank each site's BSSIDs by mean signal."""
    return access_points.compare_aps(load_samples(spark, data_dir, network))


def network_ap_lists(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """List and number each network's distinct access points across all sites."""
    return access_points.list_distinct_aps(load_samples(spark, data_dir, network))


def point_rollup(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Compute each surveyed position's best and mean signal, variability and access point count across networks."""
    return points.build_point_rollup(load_samples(spark, data_dir, network), SITE_KEY)


def sampling_points(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Label each site's sampled positions."""
    return charts.label_sampling_points(
        points.aggregate_best_signal(load_samples(spark, data_dir, network), SITE_KEY),
        SITE_KEY,
    )


def blind_spot_map(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each network's points as normal, weak or blind."""
    return charts.classify_points(
        points.aggregate_best_signal(load_samples(spark, data_dir, network)),
        NETWORK_KEY,
        thresholds,
    )


def level_histogram(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Count each network's samples by coverage level, per site."""
    return charts.level_histogram(load_samples(spark, data_dir, network))


def signal_histogram(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Count each network's points in ten bins of best signal, per site."""
    return charts.signal_histogram(
        points.aggregate_best_signal(load_samples(spark, data_dir, network))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Count the points and sites that each candidate weak threshold would flag, per network."""
    return charts.sweep_thresholds(
        points.aggregate_best_signal(load_samples(spark, data_dir, network))
    )


def worst_points_topk(
    spark: SparkSession, data_dir: str, *, network: str | None = None, count: int = 10
) -> DataFrame:
    """Return each network's top ``count`` weakest and most unstable points across all sites, to prioritise repairs."""
    return findings.find_worst_points(load_samples(spark, data_dir, network), count)


def unheard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the surveyed positions with no signal from a network that is commonly detected at the site."""
    return findings.find_no_signal_points(load_samples(spark, data_dir))


def spatial_outliers(
    spark: SparkSession, data_dir: str, *, network: str | None = None
) -> DataFrame:
    """Flag the points whose signal differs sharply from that of their neighbours."""
    return findings.find_spatial_outliers(load_samples(spark, data_dir, network))


def _write_ranked(
    ranked: DataFrame, samples: DataFrame, output: str | None, name: str
) -> DataFrame:
    if not has_samples(samples, name):
        return ranked
    return write_csv(ranked, resolve_output_dir(ranked.sparkSession, output), name)
