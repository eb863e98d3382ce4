"""Helpers for building small test tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from floorwave.operators.cleaning import filter_valid_samples
from floorwave.plans.sql import expand_macros
from floorwave.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 9, tzinfo=UTC)

# An SSID and a BSSID that appear at many sites in the sample tables.
HOME_NETWORK = "Velmora-Roam"
HOME_ACCESS_POINT = "0e:00:5c:71:a4:10"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_COLUMN_DEFAULTS = {
    **dict.fromkeys(["site_id", "run_id", "visit_id", "scan_no", "x", "y"], 1),
    **dict.fromkeys(
        ["captured_at", "received_at", "logged_at", "started_at"], START_TIME
    ),
    "ssid": "net",
    "bssid": "ap",
    "signal_text": "70%",
    "signal_avg": 70,
    "scan_count": 5,
    "grid_width": 5,
    "grid_height": 5,
    "num_samples": 25,
    "repeat_scans": 5,
    "upload_form": "samples",
    "file_path": "log.csv",
}


def timestamp_after(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows. Omitted IDs count from 1; other omitted columns get defaults or null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [
            _COLUMN_DEFAULTS | {schema.names[0]: row_id} | row
            for row_id, row in enumerate(rows, 1)
        ],
        schema,
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_samples_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return filter_valid_samples(make_df(spark, "survey_samples", rows))


def append_table_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[dict]
) -> str:
    """Append one Parquet file to a table in ``data_dir`` and return ``data_dir`` as a string."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        file_path,
    )
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL on an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(expand_macros(sql)).to_arrow_table()


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted in an order that is robust to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def group_by_prefix(rows: Iterable[tuple], key_length: int) -> dict[tuple, list[tuple]]:
    """Group rows by their first ``key_length`` values, keeping the remaining values of each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_length]].append(row[key_length:])
    return groups


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert rows match in any order, with floats within ``tolerance``. Compare schemas if ``expected`` is a table."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert _schema_signature(actual) == _schema_signature(
            expected
        ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
        expected = collect_sorted(expected)
    actual_rows = collect_sorted(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*values, tolerance)
            for values in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_data_files(directory: Path) -> list[str]:
    """Return the contents of all Spark part files under a directory, sorted by path."""
    return [file.read_bytes().decode() for file in sorted(directory.rglob("part-*"))]


def sum_plan_metric(collected_df: DataFrame, operator: str, metric: str) -> int:
    """Sum a metric over all operators of one type in the executed plan of an already collected DataFrame."""

    def sum_subtree(node) -> int:
        name = node.getClass().getSimpleName()
        if name == operator:
            return node.metrics().apply(metric).value() + sum_children(node)
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        return sum_children(node)

    def sum_children(node) -> int:
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())


@contextmanager
def losing_shuffles(spark: SparkSession, pause: float = 0.2) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output while the context is active.

    The pause between losses grows linearly. Each job is hit at most once, since Spark aborts a stage after four
    failed attempts.
    """
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> int:
        loss_count, affected_jobs = 0, set()
        while not stop_event.wait(0.02):
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and not active_jobs & affected_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                loss_count = loss_count + 1
                affected_jobs = active_jobs
                stop_event.wait(pause * loss_count)
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (
            1,
            round(value + 1e-7 / 3, 5) if isinstance(value, float | int) else value,
        )

    return [value_key(value) for value in row]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected
