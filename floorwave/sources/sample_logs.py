"""Read CSV sample logs in any layout, and append to logs in the current layout."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    row_number,
    shiftleft,
)

from floorwave.operators.cleaning import normalize_missing_values
from floorwave.operators.log_records import (
    detect_file_layouts,
    is_readable,
    parse_log_samples,
    summarize_file_parts,
    split_records,
)
from floorwave.runtime import (
    default_settings,
    materialize,
    alias_columns,
    get_partition_count,
)
from floorwave.sources.files import FileTree, list_input_files
from floorwave.sources.results import CSV_WRITE_OPTIONS, SMALL_FILE_WRITE_OPTIONS
from floorwave.sources.tables import LOG_COLUMNS, LOG_SCHEMA

log = logging.getLogger(__name__)

# Maximum number of unreadable files listed in the application log; the job's report lists all of them.
MAX_LOGGED_FILES = 20

_PART_FILE_PATTERN = r"^part-(\d+)-.*-c(\d+)\."


class SampleLogs(NamedTuple):
    """Parsed logs: the ``samples``, and all ``files`` (including unreadable ones) with their detected layouts."""

    samples: DataFrame
    files: DataFrame

    def unreadable(self) -> DataFrame:
        """Return the files that were skipped because of their ``layout``, along with their ``width``."""
        return self.files.where(~is_readable()).drop(
            "parts", "names", "header_line", "data_records"
        )


def parse_logs(
    files_df: DataFrame, lines_df: DataFrame, na_words: Sequence[str] = ()
) -> SampleLogs:
    """Parse log lines into samples and file layouts. Each line is split once, and only its fields are materialized."""
    records_df = materialize(split_records(lines_df))
    layouts_df = materialize(
        detect_file_layouts(files_df, summarize_file_parts(records_df))
    )
    return SampleLogs(parse_log_samples(records_df, layouts_df, na_words), layouts_df)


def read_logs(
    spark: SparkSession, path: str, strict: bool = False, na_words: Sequence[str] = ()
) -> SampleLogs:
    """Read one log file, or a directory recursively, using each file's path as its ``file_id``.

    Unreadable files are skipped, or raise ``ValueError`` if ``strict`` is set. Strings such as
    ``NA`` are treated as literal names unless listed in ``na_words`` as missing-value markers.
    """
    text_df = _read_text(spark, path)
    # Zero-byte files produce no rows, so they can only be found in the file listing Spark has already built.
    logs = parse_logs(
        list_input_files(text_df).toDF("file_id"),
        _extract_lines(text_df, col("_metadata.file_path")),
        na_words,
    )
    if strict and (unreadable_file := logs.unreadable().first()):
        raise ValueError(
            f"Cannot read {unreadable_file.file_id}: {unreadable_file.layout}, width {unreadable_file.width}"
        )
    return logs


def unpack_uploads(uploads_df: DataFrame, output_dir: str) -> SampleLogs:
    """Write each upload's ``csv_text`` to its own file in ``output_dir``, then parse those files as logs.

    Each task writes its uploads in ID order, and Spark names each file by partition ID and file index.
    These two numbers are packed into the result's ``file_id``. The result's ``files`` maps each one to its
    ``upload_id`` and the upload's other columns.
    """
    num_partitions = get_partition_count(uploads_df.sparkSession)
    partitioned_df = uploads_df.withColumn(
        "task", pmod(F.hash("file_id"), num_partitions)
    ).repartitionById(num_partitions, "task")
    texts_df = partitioned_df.sortWithinPartitions("file_id").select("csv_text")
    texts_df.write.mode("overwrite").options(
        maxRecordsPerFile=1, **SMALL_FILE_WRITE_OPTIONS
    ).text(output_dir)

    def build_file_id(partition_id: Column, file_index: Column) -> Column:
        return shiftleft(partition_id.cast("bigint"), 32) + file_index.cast("bigint")

    expected_file_id = build_file_id(
        col("task"),
        row_number().over(Window.partitionBy("task").orderBy("file_id")) - 1,
    )
    files_df = partitioned_df.withColumns(
        {"upload_id": col("file_id"), "file_id": expected_file_id}
    ).drop("task", "csv_text")
    parsed_file_id = build_file_id(
        *(
            regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group)
            for group in (1, 2)
        )
    )
    # Without coalescing, Spark would launch a task for every few dozen files, however small they are.
    return parse_logs(
        files_df,
        _extract_lines(
            _read_text(uploads_df.sparkSession, output_dir), parsed_file_id
        ).coalesce(num_partitions),
    )


def warn_unreadable(unreadable_df: DataFrame, name_col: str) -> None:
    """Log the first few unreadable files, identified by ``name_col``, with the reason and width of each."""
    if (
        examples := unreadable_df.select(name_col, "layout", "width")
        .orderBy(name_col)
        .take(MAX_LOGGED_FILES)
    ):
        summary = "; ".join(
            f"{file} ({layout}, width {width})" for file, layout, width in examples
        )
        log.warning("Passed over unreadable files, among them: %s", summary)


def to_log_format(samples_df: DataFrame) -> DataFrame:
    """Convert samples to the log format: a missing ``signal_std`` becomes 0 and other missing values become null."""
    return normalize_missing_values(samples_df.select("site_id", *LOG_COLUMNS)).fillna(
        0, ["signal_std"]
    )


def append_to_logs(samples_df: DataFrame, log_dir: str) -> None:
    """Append samples to the per-site logs as new files, each with one header. Existing files are unchanged."""
    formatted_df = to_log_format(samples_df)
    # Rebalancing writes one file for a small site and splits a large site across several tasks.
    writer = (
        formatted_df.hint("rebalance", "site_id")
        .write.partitionBy("site_id")
        .mode("append")
        .options(**CSV_WRITE_OPTIONS)
    )
    # Opening files takes longer than writing them, so even a small append benefits from using all cores.
    with default_settings(
        samples_df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"},
    ):
        writer.csv(log_dir)


def read_site_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all rows written by :func:`append_to_logs` as is, without cleaning."""
    reader = spark.read.schema(f"site_id bigint, {LOG_SCHEMA}").options(
        **CSV_WRITE_OPTIONS
    )
    with _limit_listing_parallelism(spark):
        return reader.csv(log_dir).select("site_id", *LOG_COLUMNS)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """List files with one task per core instead of one per directory, since logs span many small directories."""
    num_cores = spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    if not FileTree(spark, path).exists():
        raise FileNotFoundError(f"Sample log not found: {path}")
    with _limit_listing_parallelism(spark):
        return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _extract_lines(text_df: DataFrame, file_id: Column) -> DataFrame:
    """Return each line with its file ID and position. The text reader has already stripped any leading BOM."""
    position_cols = alias_columns(
        part="_metadata.file_block_start", row_no=monotonically_increasing_id()
    )
    return text_df.select(
        file_id.alias("file_id"), *position_cols, col("value").alias("line")
    )
