"""Full network analysis jobs, including the main survey-then-analysis pipeline."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from floorwave.operators import charts
from floorwave.operators.access_points import compare_aps, compute_ap_stats
from floorwave.operators.cleaning import filter_by_network, filter_valid_samples
from floorwave.operators.points import build_point_rollup, aggregate_point_signals
from floorwave.operators.reports import coverage_report, compute_coverage_stats
from floorwave.operators.scans import aggregate_raw_records
from floorwave.plans.ingest import union_upload_samples, unify_uploads
from floorwave.plans.inputs import resolve_optional_name, has_samples, load_samples
from floorwave.plans.reporting import (
    build_finding_writers,
    materialize_rollups,
    write_text_reports,
)
from floorwave.runtime import (
    materialize,
    alias_columns,
    resolve_output_dir,
    run_concurrently,
    stage_table,
)
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    SAMPLE_KEY,
    SITE_KEY,
    AP_POINT_KEY,
    Thresholds,
)
from floorwave.sources.files import FileTree
from floorwave.sources.results import SampleTable, write_table
from floorwave.sources.sample_logs import read_logs
from floorwave.sources.tables import (
    SCHEMAS,
    VISIT_SAMPLE_SCHEMA,
    read_table,
    read_uploads,
)
from floorwave.surfaces.layers import COMBINE_MODES, AP_LAYER_KIND, build_heatmap_layers
from floorwave.surfaces.store import write_heatmaps

_INVENTORY_SCHEMA = (
    "site_id long, ap_rows long, ap_heatmaps long, combined_heatmaps long, fallback_heatmaps long, "
    "point_rows long, blind_spot_rows long, unstable_rows long, average_signal double"
)

# Maps each upload form to the name of its sample count column.
_TABLE_BY_UPLOAD_FORM = {
    "dumps": "dump_samples",
    "records": "record_samples",
    "files": "file_samples",
    "samples": "logged_samples",
}


def run_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write a network's heatmaps, chart tables, findings and reports, and return output counts per site."""
    return analyse(
        load_samples(spark, data_dir),
        resolve_output_dir(spark, output),
        resolve_optional_name(network),
        thresholds,
    )


def analyse_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the full analysis on all uploads: scan dumps, scan records, logged samples and CSV files."""
    output = resolve_output_dir(spark, output)
    return analyse(
        unify_uploads(spark, data_dir, output=output),
        output,
        resolve_optional_name(network),
        thresholds,
    )


def report_from_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Union all upload forms into the ``pooled_samples`` table and report on each site's networks from it.

    The returned ``coverage_figures``, the text reports and the findings cover all networks; heatmaps and chart
    tables are filtered to ``network``. Every table is rebuilt from all uploads and overwritten, even when the result
    is empty, so late-arriving scans correct their visit's samples and a rerun always matches a fresh run.
    """
    output = resolve_output_dir(spark, output)
    samples = write_table(
        union_upload_samples(read_uploads(spark, data_dir), output),
        output,
        "pooled_samples",
    )
    network_samples = filter_by_network(samples, resolve_optional_name(network))

    def write_charts() -> None:
        run_concurrently(
            spark,
            *_build_chart_writers(
                network_samples,
                materialize(build_point_rollup(network_samples, SITE_KEY)),
                thresholds,
                output,
            ),
        )

    coverage_stats, *_ = run_concurrently(
        spark,
        partial(_write_network_stats, samples, thresholds, output),
        partial(_write_all_heatmaps, network_samples, output),
        write_charts,
    )
    return coverage_stats


def analyse_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    site_id: int = 1,
) -> DataFrame:
    """Run the full analysis on one site's CSV logs. Here ``data_dir`` is a log file or a directory of logs."""
    samples = read_logs(spark, data_dir, strict=True).samples
    site_samples = samples.select(
        "*",
        *alias_columns(site_id=f"{site_id:d}L", sample_id="struct(file_id, line_no)"),
    )
    return analyse(site_samples, resolve_output_dir(spark, output), network, thresholds)


def survey_then_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    survey: bool = True,
    analysis: bool = True,
    network: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Append samples from new scan records to a stored copy of the sample log, then report on the combined log.

    Either stage can be disabled; with ``analysis=False`` the stored log is returned. Passing ``network``
    restricts the report to that network and also runs its full analysis, including heatmaps.
    """
    output = resolve_output_dir(spark, output)
    log_path = f"{output}/sample_log"
    log_table = SampleTable(
        spark, f"{log_path}/origin=log", SCHEMAS["survey_samples"], ["sample_id"]
    )
    survey_table = SampleTable(
        spark, f"{log_path}/origin=survey", VISIT_SAMPLE_SCHEMA, SAMPLE_KEY
    )
    if survey:
        run_concurrently(
            spark,
            partial(log_table.append, read_table(spark, data_dir, "survey_samples")),
            partial(
                survey_table.append,
                aggregate_raw_records(read_table(spark, data_dir, "scan_records")),
            ),
        )
    if FileTree(spark, log_path).exists():
        logged_samples = log_table.read().withColumn("origin", lit("log"))
        surveyed_samples = survey_table.read()
        sample_log = logged_samples.unionByName(
            surveyed_samples.withColumn("origin", lit("survey")),
            allowMissingColumns=True,
        )
    else:
        sample_log = read_table(spark, data_dir, "survey_samples").withColumn(
            "origin", lit("log")
        )
    if not analysis:
        return sample_log

    # Surveyed samples have no id yet, so sort them after the logged samples, in visit order.
    sort_key = struct("origin", "sample_id", "visit_id", "x", "y")
    samples = filter_by_network(filter_valid_samples(sample_log), network).withColumn(
        "sample_id", sort_key
    )
    if network:
        analyse(samples, output, network, thresholds)
    points = aggregate_point_signals(
        samples,
        NETWORK_KEY,
        old="count_if(origin = 'log')",
        new="count_if(origin = 'survey')",
    )
    report = compute_coverage_stats(
        points, NETWORK_KEY, thresholds, old_samples="sum(old)", new_samples="sum(new)"
    )
    return (
        write_table(report, output, "coverage_figures")
        if has_samples(samples, "the report")
        else report
    )


def analyse(
    samples: DataFrame, output: str, network: str | None, thresholds: Thresholds
) -> DataFrame:
    """Write the full analysis of valid samples under ``output`` and return the output inventory per site.

    Without ``network``, findings and charts aggregate across each site's networks, and heatmaps are written for all.
    """
    spark = samples.sparkSession
    # Stage a filtered, column-pruned copy so that the log is read only once.
    columns = [
        *AP_POINT_KEY,
        "sample_id",
        "signal_avg",
        "signal_std",
        "scan_count",
        "channel",
        "radio_type",
    ]
    samples = stage_table(filter_by_network(samples, network).select(*columns))
    empty_inventory = spark.createDataFrame([], _INVENTORY_SCHEMA)
    if not has_samples(samples, f"network {network!r}" if network else "the analysis"):
        return empty_inventory
    heatmap_counts, (report, *findings) = run_concurrently(
        spark,
        partial(_write_all_heatmaps, samples, output),
        partial(_write_tables_and_reports, samples, network, thresholds, output),
    )
    inventory = report.withColumnRenamed("total_points", "point_rows").join(
        heatmap_counts, "site_id"
    )
    for count_col, df in zip(("ap_rows", "blind_spot_rows", "unstable_rows"), findings):
        inventory = inventory.join(
            df.groupBy(*SITE_KEY).agg(count("*").alias(count_col)), "site_id", "left"
        ).fillna(0, [count_col])
    return inventory.select(*empty_inventory.columns)


def _write_all_heatmaps(samples: DataFrame, output: str) -> DataFrame:
    layers = build_heatmap_layers(samples, AP_LAYER_KIND, *COMBINE_MODES)
    stored_heatmaps = write_heatmaps(
        layers, f"{output}/heatmaps/all", partition_by=["layer_kind"]
    )
    count_exprs = alias_columns(
        ap_heatmaps=f"count_if(layer_kind = '{AP_LAYER_KIND}')",
        combined_heatmaps=f"count_if(layer_kind != '{AP_LAYER_KIND}')",
        fallback_heatmaps="count_if(layer_form = 'points')",
    )
    return stored_heatmaps.layers.groupBy(*SITE_KEY).agg(*count_exprs)


def _write_tables_and_reports(
    samples: DataFrame, network: str | None, thresholds: Thresholds, output: str
) -> list[DataFrame]:
    """Write all outputs except heatmaps; return the stored report, access point summary, blind spots and unstable areas."""
    aps, points = materialize_rollups(samples, SITE_KEY)

    def write_reports() -> DataFrame:
        report = write_table(
            coverage_report(aps, points, SITE_KEY, thresholds),
            output,
            "coverage_report",
        )
        write_text_reports(report, samples, network, thresholds, output)
        return report

    result_writers = [
        write_reports,
        *build_finding_writers(aps, points, SITE_KEY, thresholds, output),
    ]
    chart_writers = _build_chart_writers(samples, points, thresholds, output)
    return run_concurrently(samples.sparkSession, *result_writers, *chart_writers)[
        : len(result_writers)
    ]


def _write_network_stats(
    samples: DataFrame, thresholds: Thresholds, output: str
) -> DataFrame:
    """Write per-network coverage statistics and findings, and per-site text reports; return the stored statistics."""
    spark = samples.sparkSession
    count_exprs = {
        name: count_if(col("upload_form") == form)
        for form, name in _TABLE_BY_UPLOAD_FORM.items()
    }
    rollups = compute_ap_stats(samples), build_point_rollup(
        samples, NETWORK_KEY, **count_exprs
    )
    aps, points = run_concurrently(
        spark, *(partial(materialize, rollup) for rollup in rollups)
    )
    coverage_stats = compute_coverage_stats(
        points, NETWORK_KEY, thresholds, **{name: F.sum(name) for name in count_exprs}
    )
    site_report = coverage_report(
        aps, aggregate_point_signals(samples, SITE_KEY), SITE_KEY, thresholds
    )
    stored_stats, *_ = run_concurrently(
        spark,
        partial(write_table, coverage_stats, output, "coverage_figures"),
        partial(write_text_reports, site_report, samples, None, thresholds, output),
        *build_finding_writers(aps, points, NETWORK_KEY, thresholds, output),
    )
    return stored_stats


def _build_chart_writers(
    samples: DataFrame, points: DataFrame, thresholds: Thresholds, output: str
) -> list[Callable[[], DataFrame]]:
    tables = {
        "sampling_points": charts.label_sampling_points(points, SITE_KEY),
        "signal_distribution": charts.signal_histogram(points, SITE_KEY),
        "blind_spot_map": charts.classify_points(points, SITE_KEY, thresholds),
        "ap_comparison": compare_aps(samples),
    }
    return [
        partial(write_table, df, f"{output}/charts", name)
        for name, df in tables.items()
    ]
