"""Input table schemas and readers.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from floorwave.sources.files import FileTree

_SCAN_SCHEMA = (
    "site_id bigint, run_id bigint, visit_id bigint, x double, y double, scan_no int, "
    "captured_at timestamp, received_at timestamp"
)

# The eleven columns of a sample log, in file order.
LOG_SCHEMA = (
    "x double, y double, ssid string, bssid string, signal_avg double, signal_min double, signal_max double, "
    "signal_std double, scan_count bigint, channel string, radio_type string"
)
LOG_COLUMNS = dict(column.split() for column in LOG_SCHEMA.split(", "))

# Samples aggregated from scans, with one row per visit and access point.
VISIT_SAMPLE_SCHEMA = f"site_id bigint, visit_id bigint, {LOG_SCHEMA}"

SCHEMAS = {
    "sites": "site_id bigint, campus string, building string, floor_no int",
    "survey_runs": (
        "run_id bigint, site_id bigint, started_at timestamp, grid_width int, grid_height int, num_samples int, "
        "repeat_scans int, scanner_model string, upload_form string"
    ),
    "scan_dumps": f"dump_id bigint, {_SCAN_SCHEMA}, dump_text string",
    "scan_records": (
        f"record_id bigint, {_SCAN_SCHEMA}, ssid string, bssid string, signal_text string, channel string, radio_type string"
    ),
    "survey_samples": (
        f"sample_id bigint, site_id bigint, run_id bigint, visit_id bigint, logged_at timestamp, {LOG_SCHEMA}"
    ),
    "sample_files": (
        "file_id bigint, site_id bigint, run_id bigint, file_path string, received_at timestamp, csv_text string"
    ),
    "report_requests": (
        "request_id bigint, site_id bigint, ssid_filter string, weak_threshold double, blind_threshold double, "
        "std_threshold double, combine_mode string"
    ),
}


class Uploads(NamedTuple):
    """The four tables of measurements uploaded by survey runs."""

    scan_dumps: DataFrame
    scan_records: DataFrame
    sample_files: DataFrame
    survey_samples: DataFrame


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read all four upload tables."""
    return Uploads(
        *(read_table(spark, data_dir, table_name) for table_name in Uploads._fields)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    # By default, Spark ignores new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{table_name}.parquet"
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{table_name}[.]parquet"
        if FileTree(spark, path).is_file()
        else path
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each input table found in ``data_dir``, and return the view names."""
    existing_tables = [
        table_name
        for table_name in SCHEMAS
        if FileTree(spark, data_dir).exists(f"{table_name}.parquet")
    ]
    for table_name in existing_tables:
        read_table(spark, data_dir, table_name).createOrReplaceTempView(table_name)
    return existing_tables
