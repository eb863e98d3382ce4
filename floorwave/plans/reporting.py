"""Coverage reports: per network, per site, per request and per campus."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from floorwave.operators import reports
from floorwave.operators.access_points import compute_ap_stats, ap_summary
from floorwave.operators.charts import level_histogram
from floorwave.operators.findings import blind_spots, unstable_areas
from floorwave.operators.points import build_point_rollup, aggregate_point_signals
from floorwave.plans.ingest import load_sample_files
from floorwave.plans.inputs import has_samples, load_samples
from floorwave.runtime import (
    materialize,
    alias_columns,
    resolve_output_dir,
    run_concurrently,
)
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    SITE_KEY,
    Keys,
    Thresholds,
)
from floorwave.sources.results import write_csv, write_table, write_texts
from floorwave.sources.tables import read_table


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the coverage report per site and network as a table, and its supporting summary and findings as CSV."""
    samples = load_samples(spark, data_dir, network)
    ap_stats, points = materialize_rollups(samples, NETWORK_KEY)
    report = reports.coverage_report(ap_stats, points, NETWORK_KEY, thresholds).drop(
        "strongest_ssid"
    )
    return _write_report(
        report,
        ap_stats,
        points,
        NETWORK_KEY,
        thresholds,
        resolve_output_dir(spark, output),
    )


def coverage_report_text(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write a plain-text report per site, aggregated across networks, and return its formatted metric lines."""
    samples = load_samples(spark, data_dir, network)
    report = materialize(
        reports.coverage_report(
            compute_ap_stats(samples),
            aggregate_point_signals(samples, SITE_KEY),
            SITE_KEY,
            thresholds,
        )
    )
    if has_samples(report, "the text reports"):
        write_text_reports(
            report, samples, network, thresholds, resolve_output_dir(spark, output)
        )
    return reports.format_report_lines(report, network, thresholds)


def report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load the uploaded CSV logs and write each site's metrics, summary and findings, aggregated across networks."""
    output = resolve_output_dir(spark, output)
    samples = load_sample_files(spark, data_dir, output=output).withColumn(
        "sample_id", struct("file_id", "line_no")
    )
    ap_stats, points = materialize_rollups(samples, SITE_KEY)
    site_counts = ap_stats.groupBy(*SITE_KEY).agg(
        *alias_columns(
            sample_count="sum(point_count)", ap_count="count(DISTINCT bssid)"
        )
    )
    report = site_counts.join(
        reports.compute_coverage_stats(points, SITE_KEY, thresholds), "site_id"
    )
    return _write_report(report, ap_stats, points, SITE_KEY, thresholds, output)


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all requested reports in one job, each with its own site, network filter and thresholds."""
    return reports.build_requested_reports(
        read_table(spark, data_dir, "report_requests"), load_samples(spark, data_dir)
    )


def campus_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Roll up coverage from floors to buildings, campuses and the whole estate."""
    sites = read_table(spark, data_dir, "sites")
    return reports.build_campus_rollup(
        load_samples(spark, data_dir, network), sites, thresholds
    )


def materialize_rollups(samples: DataFrame, group_keys: Keys) -> list[DataFrame]:
    """Materialize the access point statistics and point rollup, so a report and its findings can reuse them."""
    rollups = compute_ap_stats(samples), build_point_rollup(samples, group_keys)
    return run_concurrently(
        samples.sparkSession, *(partial(materialize, rollup) for rollup in rollups)
    )


def build_finding_writers(
    ap_stats: DataFrame,
    points: DataFrame,
    group_keys: Keys,
    thresholds: Thresholds,
    folder: str,
) -> list[Callable[[], DataFrame]]:
    """Return callables that write the access point summary, blind spots and unstable areas as CSV."""
    return [
        lambda: write_csv(ap_summary(ap_stats), folder, "ap_summary"),
        lambda: write_csv(
            blind_spots(points, group_keys, thresholds), folder, "blind_spots"
        ),
        lambda: write_csv(
            unstable_areas(points, group_keys, thresholds), folder, "unstable_areas"
        ),
    ]


def write_text_reports(
    report: DataFrame,
    samples: DataFrame,
    network: str | None,
    thresholds: Thresholds,
    folder: str,
) -> None:
    """Write each row of a per-site report as a text file under ``reports``."""
    texts = reports.render_report_texts(
        reports.format_report_lines(report, network, thresholds),
        level_histogram(samples, SITE_KEY),
    )
    write_texts(texts, folder, "reports", SITE_KEY)


def _write_report(
    report: DataFrame,
    ap_stats: DataFrame,
    points: DataFrame,
    group_keys: Keys,
    thresholds: Thresholds,
    folder: str,
) -> DataFrame:
    if not has_samples(ap_stats, "the coverage report"):
        return report
    finding_writers = build_finding_writers(
        ap_stats, points, group_keys, thresholds, folder
    )
    written, *_ = run_concurrently(
        report.sparkSession,
        partial(write_table, report, folder, "coverage_report"),
        *finding_writers,
    )
    return written
