"""Jobs that incrementally update a table and return it. Rerun with the same output directory to ingest new data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floorwave.operators.cleaning import filter_valid_samples
from floorwave.runtime import resolve_output_dir
from floorwave.settings import (
    ACCESS_POINT_KEY,
    DEFAULT_THRESHOLDS,
    POINT_KEY,
    AP_POINT_KEY,
    Thresholds,
)
from floorwave.sources.tables import read_table, stream_table
from floorwave.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    split_by_id_range,
)
from floorwave.streaming.sample_tables import (
    ApSummaries,
    CoverageAlerts,
    CurrentSamples,
    PointStatus,
)
from floorwave.streaming.scan_tables import (
    CaptureCounts,
    RunProgress,
    SignalWindows,
    VisitSamples,
)
from floorwave.streaming.sessions import SessionLog
from floorwave.streaming.upload_tables import SyncedLogs


def survey_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one sample per visit and access point from streamed scan dumps, handling late data and duplicates."""
    table_dir = f"{resolve_output_dir(spark, output)}/visit_samples"
    samples = VisitSamples(spark, table_dir)
    run_foreach_batch(
        stream_table(spark, data_dir, "scan_dumps", pace.files_per_batch),
        samples.apply,
        table_dir,
        pace,
    )
    return samples.table.read()


def stream_capture_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor scanner health: count scans, empty scans, records and late uploads per site and ten-minute window."""
    table_dir = f"{resolve_output_dir(spark, output)}/capture_counts"
    counts = CaptureCounts(spark, table_dir)
    run_foreach_batch(
        stream_table(spark, data_dir, "scan_dumps", pace.files_per_batch),
        counts.apply,
        table_dir,
        pace,
    )
    return counts.table.read()


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each run's progress against its plan as its dumps arrive."""
    table_dir = f"{resolve_output_dir(spark, output)}/run_progress"
    progress = RunProgress(spark, table_dir, read_table(spark, data_dir, "survey_runs"))
    dumps = stream_table(spark, data_dir, "scan_dumps", pace.files_per_batch)
    run_foreach_batch(dumps.drop("dump_text"), progress.apply, table_dir, pace)
    return progress.table.read()


def stream_ap_signal_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate each access point's raw signal over ten-minute windows that slide every five minutes."""
    table_dir = f"{resolve_output_dir(spark, output)}/signal_windows"
    windows = SignalWindows(spark, table_dir)
    records = stream_table(spark, data_dir, "scan_records", pace.files_per_batch)
    signal_records = records.select(
        "record_id", "site_id", "captured_at", "ssid", "bssid", "signal_text"
    )
    run_foreach_batch(signal_records, windows.apply, table_dir, pace)
    return windows.table.read()


def stream_visit_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    with_open: bool = True,
) -> DataFrame:
    """Sessionize scan records, appending a sample as each session closes and quarantining very late records.

    If ``with_open`` is true, the result also includes the current state of sessions that are still open.
    """
    sessions = SessionLog(spark, f"{resolve_output_dir(spark, output)}/visit_sessions")
    closed_sessions = sessions.follow(
        stream_table(spark, data_dir, "scan_records", pace.files_per_batch), pace
    )
    return (
        sessions.with_open(closed_sessions, read_table(spark, data_dir, "scan_records"))
        if with_open
        else closed_sessions
    )


def stream_point_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Maintain a live map of blind, weak and unstable points as samples are logged."""
    table_dir = f"{resolve_output_dir(spark, output)}/point_status"
    status = PointStatus(spark, table_dir, thresholds)
    samples = _stream_valid_samples(spark, data_dir, pace)
    run_foreach_batch(
        samples.select(*AP_POINT_KEY, "logged_at", "signal_avg", "signal_std"),
        status.apply,
        table_dir,
        pace,
    )
    return status.read()


def stream_coverage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Record an alert for each visit that changes a point's area type, including recoveries."""
    table_dir = f"{resolve_output_dir(spark, output)}/coverage_alerts"
    alerts = CoverageAlerts(spark, table_dir, thresholds)
    samples = _stream_valid_samples(spark, data_dir, pace)
    run_foreach_batch(
        samples.select(*POINT_KEY, "logged_at", "signal_avg"),
        alerts.apply,
        table_dir,
        pace,
    )
    return alerts.table.read()


def current_samples_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    batches: int = 3,
) -> DataFrame:
    """Upsert the latest sample for each access point and position."""
    table_dir = f"{resolve_output_dir(spark, output)}/current_samples"
    current_samples = CurrentSamples(spark, table_dir)
    samples = _stream_valid_samples(spark, data_dir, pace).select(
        *current_samples.table.columns
    )
    run_foreach_batch(
        samples, partial(_merge_in_batches, current_samples, batches), table_dir, pace
    )
    return current_samples.table.read()


def ap_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update each access point's summary without rereading earlier samples."""
    table_dir = f"{resolve_output_dir(spark, output)}/ap_summaries"
    summaries = ApSummaries(spark, table_dir)
    required_columns = [
        *ACCESS_POINT_KEY,
        "sample_id",
        "logged_at",
        "signal_avg",
        "signal_std",
        "scan_count",
    ]
    samples = _stream_valid_samples(spark, data_dir, pace).select(*required_columns)
    run_foreach_batch(
        samples, partial(_merge_in_batches, summaries, batches), table_dir, pace
    )
    return summaries.table.read().drop("std_count")


def sample_file_sync(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Sync a sample table with re-uploaded CSV logs, and return a summary of its contents per path."""
    logs = SyncedLogs(spark, f"{resolve_output_dir(spark, output)}/synced_logs")
    for files, _ in split_by_id_range(
        logs.pending(read_table(spark, data_dir, "sample_files")), "file_id", batches
    ):
        logs.apply(files)
    return logs.summary()


def _stream_valid_samples(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return filter_valid_samples(
        stream_table(spark, data_dir, "survey_samples", pace.files_per_batch)
    )


def _merge_in_batches(
    target: CurrentSamples | ApSummaries, count: int, samples: DataFrame, delivery: str
) -> None:
    """Merge a micro-batch of samples in ``count`` ID ranges, committing each range separately.

    After a restart, the same files are replayed under the same ``delivery`` name and committed ranges are skipped.
    """
    committed_batches = (batch_name.split("_") for batch_name in target.table.batches())
    if committed_ids := [
        int(last_id)
        for batch_delivery, last_id in committed_batches
        if batch_delivery == delivery
    ]:
        samples = samples.where(col("sample_id") > max(committed_ids))
    for batch_df, last_id in split_by_id_range(samples, "sample_id", count):
        target.apply(batch_df, f"{delivery}_{last_id}")
