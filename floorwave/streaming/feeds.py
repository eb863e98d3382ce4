"""Helpers for running streams and passing batches to incrementally updated tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floorwave.runtime import default_settings, get_partition_count

# Use RocksDB to keep state on executor disks instead of the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    By default, the stream processes all available files in one batch and stops, which suits scheduled jobs. With an
    interval such as ``every="1 minute"``, it keeps running on a processing-time trigger.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def start(
    stream_df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_dir``.

    The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when the query first starts.
    """
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    spark = stream_df.sparkSession
    with default_settings(
        spark,
        STATE_STORE_CONF | {"spark.sql.shuffle.partitions": get_partition_count(spark)},
    ):
        return (
            configure_sink(stream_df.writeStream)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger_kwargs)
            .start()
        )


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch(df, batch_id)`` per micro-batch. A restart may replay the last batch with the same ID."""

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(
            lambda df, batch_id: process_batch(df, str(batch_id))
        )

    start(
        stream_df, configure_sink, f"{output_dir}/checkpoint", trigger_config
    ).awaitTermination()


def split_by_id_range(
    df: DataFrame, id_column: str, num_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Split ``df`` into up to ``num_batches`` contiguous ID ranges, using each upper bound as the batch ID."""
    start_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if start_id is None:
        return
    for end_id in sorted(
        {
            start_id + (max_id - start_id) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    ):
        yield df.where(col(id_column).between(start_id, end_id)), str(end_id)
        start_id = end_id + 1
