"""Range-partition records into equal-sized shards, using splitters from size-weighted samples.

The key space starts as a single range. Each oversized range is split at the quantiles of a size-weighted
sample of its keys, and exact statistics are then computed for all ranges. A range is oversized if it extends
past the end of the shard it starts in, or exceeds one task's share of bytes or rows. Sampling therefore
affects only how quickly the search converges, never the final shard boundaries.

The samples and totals collected to the driver scale with the number of shards and tasks, not with the data.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from floorwave.llm.frames import constant_array, uniform, unwrap_rows, wrap_rows
from floorwave.runtime import (
    alias_columns,
    get_partition_count,
    stage_table,
    with_columns_no_pushdown,
)

_SUBDIVISIONS = 32
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class _RangeStats:
    """Row count and byte size of a key range, plus the cumulative totals of all preceding ranges."""

    rows: int
    size: int
    rows_before: int
    size_before: int


def assign_shards(
    records: DataFrame, key: Sequence[Column | str], size: Column | str, num_shards: int
) -> DataFrame:
    """Assign each record a ``shard`` and a ``slot`` within that shard, both zero-based and ordered by ``key``.

    The cumulative size in key order is divided into ``num_shards`` equal intervals, and each record goes to the
    shard containing its midpoint. Each shard's size is therefore within one record of the mean, and a shard is
    empty only if records are larger than that mean. ``key`` lists integer or string columns; nulls sort first.
    Any number of records may share a key; they are ordered by size and may span shards. A size that is null
    or below 1 is treated as 1.

    The result is range-partitioned and sorted, so it can be written without another shuffle.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = greatest(size, lit(1)).cast("bigint")
    key_columns = {
        f"part_{i}": col(column) if isinstance(column, str) else column
        for i, column in enumerate(key)
    }
    # Stage the tie-breaking row number so that it stays stable across passes and task retries.
    staged_df = stage_table(
        wrap_rows(
            records,
            key=struct(
                *alias_columns(
                    **key_columns, size=size, row_no=monotonically_increasing_id()
                )
            ),
        )
    )

    num_tasks = get_partition_count(records.sparkSession)
    splitters, ranges = _compute_key_ranges(
        staged_df.select("key"), num_shards, num_tasks
    )
    shard, first_slot, task = (
        constant_array(values, "bigint")[col("range_no")]
        for values in _assign_ranges(ranges, num_shards, num_tasks)
    )
    partitioned_df = (
        _with_range_number(staged_df, splitters)
        .withColumn("task", task.cast("int"))
        .repartitionById(num_tasks, "task")
    )
    slot = (
        first_slot
        + row_number().over(Window.partitionBy("task", "range_no").orderBy("key"))
        - 1
    )
    return unwrap_rows(partitioned_df, records, shard=shard.cast("int"), slot=slot)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_key_ranges(
    keys_df: DataFrame, num_shards: int, num_tasks: int
) -> tuple[list[str], list[_RangeStats]]:
    """Return ascending JSON-encoded splitters that leave no range oversized, and the resulting range statistics."""
    splitters, ranges = [], _compute_range_stats(keys_df, [])
    total = ranges[0]

    def is_oversized(stats: _RangeStats) -> bool:
        shard_end = (stats.size_before * num_shards // total.size + 1) * total.size
        exceeds_task_share = (
            stats.size * num_tasks > total.size or stats.rows * num_tasks > total.rows
        )
        return (
            exceeds_task_share
            or (stats.size_before + stats.size) * num_shards > shard_end
        )

    iteration = 0
    while oversized := {
        i: stats
        for i, stats in enumerate(ranges)
        if stats.rows > 1 and is_oversized(stats)
    }:
        fractions = {
            i: max(stats.size / total.size, stats.rows / total.rows)
            for i, stats in oversized.items()
        }
        split_counts = {
            i: max(_SUBDIVISIONS, 4 * max(num_tasks, num_shards) * fraction)
            for i, fraction in fractions.items()
        }
        step_sizes = [
            ranges[i].size / split_counts[i] if i in split_counts else None
            for i in range(len(ranges))
        ]
        new_splitters = _compute_quantile_splitters(
            _with_range_number(keys_df, splitters), step_sizes, iteration
        )
        splitters = [
            splitter
            for i in range(len(ranges))
            for splitter in (*new_splitters[i], *splitters[i : i + 1])
        ]
        ranges, iteration = _compute_range_stats(keys_df, splitters), iteration + 1
    return splitters, ranges


def _compute_quantile_splitters(
    keys_df: DataFrame, step_sizes: list[float | None], seed: int
) -> dict[int, list[str]]:
    """For each range with a step size, return splitters spaced approximately that many bytes apart."""
    bytes_per_sample = (
        constant_array(step_sizes, "double")[col("range_no")] / _SAMPLES_PER_RANGE
    )
    sampled_df = keys_df.where(
        uniform(lit(seed), "key") * bytes_per_sample < col("key.size")
    ).select(
        "range_no",
        "key",
        greatest("key.size", bytes_per_sample).alias("weight"),
        to_json("key").alias("at"),
        to_json(col("key").withField("row_no", col("key.row_no") + 1)).alias("after"),
    )
    sample = sampled_df.agg(
        sort_array(collect_list(struct(*sampled_df.columns)))
    ).first()[0]
    splitters = defaultdict(list)
    running_weight = defaultdict(float)
    for range_no, _, weight, key_json, next_key_json in sample:
        running_weight[range_no] += weight
        if running_weight[range_no] >= step_sizes[range_no]:
            # Isolate a record in its own range if it alone reaches the step size.
            splitters[range_no] += (
                [key_json, next_key_json]
                if weight >= step_sizes[range_no]
                else [next_key_json]
            )
            running_weight[range_no] = 0.0
    return splitters


def _compute_range_stats(keys_df: DataFrame, splitters: list[str]) -> list[_RangeStats]:
    totals = (
        _with_range_number(keys_df, splitters)
        .groupBy("range_no")
        .agg(count("*"), F.sum("key.size"))
        .collect()
    )
    totals_by_range = {
        range_no: (row_count, size) for range_no, row_count, size in totals
    }
    row_counts, sizes = zip(
        *(
            totals_by_range.get(range_no, (0, 0))
            for range_no in range(len(splitters) + 1)
        )
    )
    return list(
        map(
            _RangeStats,
            row_counts,
            sizes,
            accumulate(row_counts, initial=0),
            accumulate(sizes, initial=0),
        )
    )


def _with_range_number(df: DataFrame, splitters: list[str]) -> DataFrame:
    """Add ``range_no``, the number of splitters less than or equal to the key, using binary search."""
    bounds = from_json(
        lit(f"[{','.join(splitters)}]"), ArrayType(df.schema["key"].dataType)
    )
    strides = constant_array(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) <= col("key"), index + stride
        ).otherwise(index)

    return with_columns_no_pushdown(df, range_no=aggregate(strides, lit(0), advance))


def _assign_ranges(
    ranges: list[_RangeStats], num_shards: int, num_tasks: int
) -> tuple[list[int], list[int], list[int]]:
    """Return the shard, first slot and task assigned to each range."""
    total_rows = max(sum(stats.rows for stats in ranges), 1)
    total_size = max(sum(stats.size for stats in ranges), 1)
    shard_ids = [
        min(
            (2 * stats.size_before + stats.size) * num_shards // (2 * total_size),
            num_shards - 1,
        )
        for stats in ranges
    ]
    rows_before = np.array([stats.rows_before for stats in ranges])
    first_slots = rows_before - rows_before[np.searchsorted(shard_ids, shard_ids)]
    load_before = [
        (stats.rows_before / total_rows + stats.size_before / total_size) / 2
        for stats in ranges
    ]
    return (
        shard_ids,
        first_slots.tolist(),
        [min(int(load * num_tasks), num_tasks - 1) for load in load_before],
    )
