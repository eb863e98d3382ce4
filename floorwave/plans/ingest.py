"""Ingestion jobs that convert scanner uploads (dumps, records and CSV logs) into samples."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from floorwave.algorithms.ordering import union_with_row_numbers
from floorwave.operators import dumps, scans
from floorwave.operators.cleaning import filter_valid_samples
from floorwave.operators.log_records import (
    explode_upload_lines,
    summarize_uploads_by_path,
)
from floorwave.runtime import (
    join_hot,
    materialize,
    alias_columns,
    resolve_output_dir,
    run_concurrently,
    scratch,
)
from floorwave.settings import RUN_KEY, SAMPLE_KEY, AP_POINT_KEY, VISIT_KEY
from floorwave.sources.files import FileTree
from floorwave.sources.results import SampleTable, write_table
from floorwave.sources.sample_logs import (
    append_to_logs,
    to_log_format,
    parse_logs,
    read_site_logs,
    unpack_uploads,
    warn_unreadable,
)
from floorwave.sources.tables import (
    LOG_COLUMNS,
    VISIT_SAMPLE_SCHEMA,
    Uploads,
    read_table,
    read_uploads,
)
from floorwave.streaming.feeds import split_by_id_range

log = logging.getLogger(__name__)


def survey_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate scan dumps into one sample per visit and access point, and append them to ``ingested_samples``.

    An existing sample is updated if more scans have arrived for its visit. Failed scans are written to
    ``empty_scans``, and the sample count per visit to ``visit_log``.
    """
    output = resolve_output_dir(spark, output)
    readings = _load_dump_readings(spark, data_dir)
    log_level = expr("if(logged_rows = 0, 'WARNING', 'INFO')")
    visits = (
        dumps.build_capture_log(readings)
        .drop("records_per_scan")
        .withColumn("level", log_level)
    )

    def append_samples() -> DataFrame:
        table = SampleTable(
            spark, f"{output}/ingested_samples", VISIT_SAMPLE_SCHEMA, SAMPLE_KEY
        )
        return table.append(dumps.aggregate_dump_readings(readings))

    def write_visit_log() -> None:
        if (
            empty_visit_count := write_table(visits, output, "visit_log")
            .where("logged_rows = 0")
            .count()
        ):
            log.warning(
                "%d visits gave no samples; see %s/visit_log", empty_visit_count, output
            )

    samples, *_ = run_concurrently(
        spark,
        append_samples,
        partial(_log_empty_scans, readings, output),
        write_visit_log,
    )
    return samples


def parse_scan_dumps(
    spark: SparkSession, data_dir: str, *, attribution: str = "own"
) -> DataFrame:
    """Parse the scan tool's English or Chinese output into one record per access point."""
    raw_dumps = read_table(spark, data_dir, "scan_dumps")
    records = dumps.parse_dumps(
        raw_dumps.select("dump_id", "site_id", "visit_id", "captured_at", "dump_text"),
        attribution,
    )
    return records.select(*dict.fromkeys(["dump_id", "entry_no", *records.columns]))


def parse_scan_dumps_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dumps with the SSIDs assigned by legacy scanners alongside the correct ones, to audit old logs."""
    return parse_scan_dumps(spark, data_dir, attribution="carry")


def capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each scan captured and how many samples each visit produces."""
    return dumps.build_capture_log(_load_dump_readings(spark, data_dir))


def aggregate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each visit's repeated scan records into signal statistics per access point."""
    return scans.aggregate_raw_records(read_table(spark, data_dir, "scan_records"))


def validate_scan_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate scan records and write them partitioned by outcome; rejects keep their raw values and a reason."""
    classified = scans.classify_records(read_table(spark, data_dir, "scan_records"))
    written = write_table(
        classified,
        resolve_output_dir(spark, output),
        "checked_records",
        partition_by=["outcome"],
    )
    return written.select(
        "record_id", "ssid", "bssid", "signal_value", "status", "copies"
    )


def load_sample_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Unpack the uploaded CSV logs into the ``unpacked_uploads`` directory and load them into ``loaded_samples``.

    Skipped files are listed in the ``unreadable_files`` table with their name, reason and column count.
    """
    output = resolve_output_dir(spark, output)
    logs = unpack_uploads(
        read_table(spark, data_dir, "sample_files"), f"{output}/unpacked_uploads"
    )
    samples = join_hot(
        logs.samples, logs.files.select("file_id", "upload_id", "site_id"), ["file_id"]
    )
    samples = samples.select(
        *alias_columns(file_id="upload_id", line_no="int(line_no)"),
        "site_id",
        *LOG_COLUMNS,
    )
    unreadable = logs.unreadable().select(
        *alias_columns(file_id="upload_id"), "layout", "width", "site_id", "file_path"
    )
    written, _ = run_concurrently(
        spark,
        lambda: write_table(samples, output, "loaded_samples"),
        lambda: warn_unreadable(
            write_table(unreadable, output, "unreadable_files"), "file_path"
        ),
    )
    return written


def sample_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded log's layout (or why it is unreadable) and its number of complete records."""
    uploads = read_table(spark, data_dir, "sample_files")
    logs = parse_logs(
        uploads.select("file_id", "file_path"), explode_upload_lines(uploads)
    )
    valid_counts = logs.samples.groupBy("file_id").agg(
        *alias_columns(kept_records="count(*)")
    )
    audit = logs.files.join(valid_counts, "file_id", "left").fillna(0, ["kept_records"])
    return audit.select(
        "file_id", "file_path", "layout", "width", "data_records", "kept_records"
    )


def append_sample_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Export all samples to per-site CSV logs in batches, and return the contents of the logs.

    Progress is derived from the logs themselves, so a rerun or restart appends only the missing rows.
    """
    log_dir = f"{resolve_output_dir(spark, output)}/site_logs"
    samples = read_table(spark, data_dir, "survey_samples")
    if FileTree(spark, log_dir).exists():
        pending_batches = [
            materialize(
                to_log_format(samples).exceptAll(read_site_logs(spark, log_dir))
            )
        ]
    else:
        pending_batches = [
            df for df, _ in split_by_id_range(samples, "sample_id", batches)
        ] or [samples]
    for batch_df in pending_batches:
        append_to_logs(batch_df, log_dir)
    return read_site_logs(spark, log_dir)


def unify_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Combine all upload formats into one sample log under ``unified``, a data directory for the sample jobs.

    The rows come from :func:`union_upload_samples`. The sample jobs require a visit ID, so samples from a
    CSV file use the negated file ID.
    """
    output = resolve_output_dir(spark, output)
    combined = union_upload_samples(read_uploads(spark, data_dir), output)
    samples = combined.withColumn(
        "visit_id", expr("coalesce(visit_id, -file_id)")
    ).drop("file_id", "line_no")
    return write_table(samples, f"{output}/unified", "survey_samples.parquet")


def union_upload_samples(uploads: Uploads, output: str) -> DataFrame:
    """Union the valid samples from all uploads, each with its ``upload_form``, run, timestamp and log position.

    A run uploads dumps, records, samples or files, so no single input table covers the whole estate.
    Already logged samples come first, in their original order. The rest are ordered by time: the end of the
    visit or the arrival of the file. If a log was uploaded more than once, only the latest readable file is
    used; its samples have ``file_id`` and ``line_no`` instead of a visit ID. Inputs that produced no samples
    are listed in ``empty_scans`` and ``unreadable_files`` under ``output``.
    """

    def load_from_dumps() -> DataFrame:
        readings = materialize(dumps.parse_dump_readings(uploads.scan_dumps))
        _log_empty_scans(readings, output)
        return _with_run_and_time(
            dumps.aggregate_dump_readings(readings), uploads.scan_dumps
        )

    def load_from_records() -> DataFrame:
        return _with_run_and_time(
            scans.aggregate_raw_records(uploads.scan_records), uploads.scan_records
        )

    def load_from_files() -> DataFrame:
        logs = parse_logs(
            uploads.sample_files.drop("csv_text"),
            explode_upload_lines(uploads.sample_files),
        )
        unreadable = logs.unreadable().select(
            "file_id", "layout", "width", "site_id", "file_path"
        )
        warn_unreadable(
            write_table(unreadable, output, "unreadable_files"), "file_path"
        )
        latest_files = logs.files.join(
            summarize_uploads_by_path(logs.files), "file_id", "left_semi"
        )
        file_metadata = latest_files.select(
            "file_id", *RUN_KEY, *alias_columns(logged_at="received_at")
        )
        return join_hot(logs.samples, file_metadata.hint("shuffle_hash"), ["file_id"])

    dump_samples, record_samples, file_samples = run_concurrently(
        uploads.scan_dumps.sparkSession,
        load_from_dumps,
        load_from_records,
        load_from_files,
    )
    logged_samples = uploads.survey_samples.withColumnRenamed("sample_id", "logged_as")
    samples_by_form = {
        "samples": logged_samples,
        "dumps": dump_samples,
        "records": record_samples,
        "files": file_samples,
    }
    tagged_dfs = (
        df.withColumn("upload_form", lit(form)) for form, df in samples_by_form.items()
    )
    combined = filter_valid_samples(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )
    sort_keys = [
        "logged_at",
        "upload_form",
        "visit_id",
        -col("file_id"),
        "line_no",
        *AP_POINT_KEY,
    ]
    with scratch() as stage:
        logged = combined.where("logged_as IS NOT NULL")
        unlogged = stage(combined.where("logged_as IS NULL"))
        numbered = union_with_row_numbers(
            [(logged, ["logged_as", *sort_keys]), (unlogged, sort_keys)], "sample_id"
        )
    lineage_columns = ["upload_form", "file_id", "line_no"]
    return numbered.select(
        "sample_id", *RUN_KEY, "visit_id", "logged_at", *LOG_COLUMNS, *lineage_columns
    )


def _log_empty_scans(readings: DataFrame, output: str) -> None:
    if empty_scan_count := write_table(
        dumps.build_scan_log(readings).where("record_count = 0"), output, "empty_scans"
    ).count():
        log.warning(
            "%d scans failed or heard nothing; see %s/empty_scans",
            empty_scan_count,
            output,
        )


def _with_run_and_time(samples: DataFrame, raw_scans: DataFrame) -> DataFrame:
    visits = raw_scans.groupBy(*VISIT_KEY).agg(
        *alias_columns(run_id="min(run_id)", logged_at="max(captured_at)")
    )
    return join_hot(samples, visits, VISIT_KEY)


def _load_dump_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        dumps.parse_dump_readings(read_table(spark, data_dir, "scan_dumps"))
    )
