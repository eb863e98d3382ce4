"""Spark utilities shared by all jobs: checkpointing, staging, partitioning, skew handling and concurrency."""

import logging
import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from floorwave.settings import Keys

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]

HASH_COLUMN = "_hash"

# Config key for the results directory, used when a job is given no output directory.
RESULTS_DIR_CONF = "spark.floorwave.results.dir"

# An input with fewer partitions than both this limit and the core count is at most tens of megabytes.
SMALL_INPUT_PARTITIONS = 16

# Maps each DataFrame returned by `stage_table` to its directory. No other directory is ever deleted.
_STAGING_PATHS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="floorwave-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path under the directory configured by ``RESULTS_DIR_CONF``.

    If neither is set, the caller only needs the returned rows, so the output is treated as intermediate data
    and goes to the shared directory.
    """
    if output:
        return output
    output_dir = f"{spark.conf.get(RESULTS_DIR_CONF, None) or shared_folder(spark)}/floorwave-{uuid.uuid4().hex}"
    log.info("Writing to %s", output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_table(
    rows: DataFrame, partition_by: Keys = (), within: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table under ``within`` (default: the shared directory) and read it back.

    Iterative algorithms use this instead of :func:`materialize`. A checkpoint inherits its plan's size estimate,
    which multiplies with every join in every iteration, whereas a table is planned using its actual size.
    """
    path = f"{within or shared_folder(rows.sparkSession)}/floorwave-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _STAGING_PATHS[staged] = path
    return staged


def release_staged_tables(*tables: DataFrame | None) -> None:
    """Delete the files of :func:`stage_table` tables that are no longer needed; other DataFrames are ignored."""
    for table in tables:
        if table is not None and (staging_dir := _STAGING_PATHS.pop(table, None)):
            spark = table.sparkSession
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(staging_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch() -> Iterator[Stage]:
    """Yield a :func:`stage_table` wrapper for temporary tables, which are deleted when the block exits."""
    staged_tables = []

    def stage(rows: DataFrame) -> DataFrame:
        staged_tables.append(stage_table(rows))
        return staged_tables[-1]

    try:
        yield stage
    finally:
        release_staged_tables(*staged_tables)


def get_partition_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` before a step with a high per-row cost.

    The explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    """
    return rows.repartition(get_partition_count(rows.sparkSession), *keys)


def repartition_by_hash(rows: DataFrame, keys: Keys) -> DataFrame:
    """Add a hash of ``keys`` as ``HASH_COLUMN`` and :func:`spread` by it; include it in grouping or join keys.

    Spark normalises floating-point keys, so partitioning by them directly would cause a second shuffle.
    """
    return spread(rows.withColumn(HASH_COLUMN, xxhash64(*keys)), HASH_COLUMN)


def is_small_input(rows: DataFrame) -> bool:
    """Return whether a freshly read input is too small for Spark to give each core a partition."""
    return rows.rdd.getNumPartitions() < min(
        rows.sparkSession.sparkContext.defaultParallelism, SMALL_INPUT_PARTITIONS
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing; a large input is not shuffled."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
        if is_small_input(rows)
        else rows
    )


def join_hot(
    rows: DataFrame, other: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` that may be heavily skewed in ``rows``.

    AQE splits a skewed partition across tasks only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregation on the same keys, before or after, prevents that.
    Adding a hash of the keys to the join keys gives the join a partitioning that no other step shares.
    """
    dtypes = dict(rows.dtypes)
    hash_expr = f"xxhash64({', '.join(f'CAST(`{key}` AS {dtypes[key]})' for key in keys)}) AS {HASH_COLUMN}"
    return (
        rows.selectExpr("*", hash_expr)
        .join(other.selectExpr("*", hash_expr), [HASH_COLUMN, *keys], how)
        .drop(HASH_COLUMN)
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but stop later filters from re-evaluating their expensive expressions.

    Predicate pushdown inlines a projected expression into each filter that uses it, but not a generator's output.
    """
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order; exceptions propagate."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
