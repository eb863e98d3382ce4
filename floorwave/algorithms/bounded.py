"""Helpers that apply Python functions to size-bounded groups or fixed-size blocks of rows.

Rows are transferred in Arrow batches. The function receives plain Python values, with structs as tuples,
and returns tuples.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from floorwave.runtime import HASH_COLUMN, join_hot, repartition_by_hash
from floorwave.settings import Keys

# Maximum number of rows passed to a single Python call.
MAX_ROWS_PER_TASK = 200_000


def split_by_group_size(
    df: DataFrame, group_cols: Keys, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger groups (None if there are none)."""
    large_groups_df = df.groupBy(*group_cols).count().where(col("count") > max_rows)
    if large_groups_df.isEmpty():
        return df, None
    return join_hot(df, large_groups_df, group_cols, "left_anti"), join_hot(
        df, large_groups_df, group_cols, "left_semi"
    )


def solve_groups(
    df: DataFrame,
    group_cols: Keys,
    value_cols: Keys,
    func: Callable[..., Iterable[tuple]],
    schema: StructType | str,
    *context_cols: Column | str,
) -> DataFrame:
    """Call ``func(rows, *context_cols)`` on each group and return its output tuples with the group columns.

    ``rows`` holds the group's ``value_cols``, sorted so that task retries are deterministic.
    The caller must bound the group size, either by construction or with :func:`split_by_group_size`.
    """
    return_type = ArrayType(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    arrow_return_type = to_arrow_type(return_type)

    def process_group(columns: tuple[pa.Array, ...], index: int) -> pa.Array:
        rows, *context = (
            _arrow_to_list(column.slice(index, 1))[0] for column in columns
        )
        return pa.array([list(func(sorted(rows), *context))], arrow_return_type)

    # A batch holds many groups, but only one at a time is converted to Python objects.
    @arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_group(columns, index) for index in range(len(columns[0]))]
        )

    grouped_df = (
        repartition_by_hash(df, group_cols)
        .groupBy(HASH_COLUMN, *group_cols)
        .agg(collect_list(struct(*value_cols)).alias("_items"))
    )
    return grouped_df.select(
        *group_cols, inline(process_batch("_items", *context_cols))
    )


def apply_per_block(
    df: DataFrame,
    func: Callable[[tuple], Iterable[tuple]],
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Apply ``func`` to each partition in consecutive blocks of up to ``block_rows`` rows."""
    arrow_row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            _arrow_to_list(batch.to_struct_array()) for batch in batches
        )
        for block in batched(rows, block_rows):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(func(block)), arrow_row_type)
            )

    return df.mapInArrow(process_partition, schema)


def _arrow_to_list(values: pa.Array) -> list:
    if pa.types.is_struct(values.type):
        tuples = zip(*map(_arrow_to_list, values.flatten()))
        if not values.null_count:
            return list(tuples)
        return [
            value if valid else None
            for value, valid in zip(tuples, _arrow_to_list(values.is_valid()))
        ]
    if pa.types.is_list(values.type):
        elements = _arrow_to_list(values.flatten())
        offsets = _arrow_to_list(values.offsets)
        return [
            elements[start - offsets[0] : end - offsets[0]]
            for start, end in pairwise(offsets)
        ]
    return (
        values.to_pylist()
        if values.null_count
        else values.to_numpy(zero_copy_only=False).tolist()
    )
