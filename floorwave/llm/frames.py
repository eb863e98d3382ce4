"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from floorwave.runtime import alias_columns


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns so that downstream filters do not re-evaluate it."""
    fields = inline(array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def wrap_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct alongside ``extra_cols``, avoiding name collisions."""
    field_names = [f"_{position}" for position in range(len(df.columns))]
    renamed_df = df.select(*extra_cols.values(), "*").toDF(*extra_cols, *field_names)
    return renamed_df.select(*extra_cols, struct(*field_names).alias("row"))


def wrapped_column(original_df: DataFrame, col_name: str) -> Column:
    """Return the struct field in which :func:`wrap_rows` stores a column of ``original_df``."""
    return col(f"row._{original_df.columns.index(col_name)}")


def unwrap_rows(
    wrapped_df: DataFrame, original_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Reverse :func:`wrap_rows`. Result columns overwrite input columns of the same name or are appended."""
    input_names = original_df.columns
    values = [
        result_cols.get(name.lower(), col(f"row._{position}"))
        for position, name in enumerate(input_names)
    ]
    new_cols = {
        name: value
        for name, value in result_cols.items()
        if name not in map(str.lower, input_names)
    }
    output_names = [
        name.lower() if name.lower() in result_cols else name for name in input_names
    ]
    return wrapped_df.select(*values, *new_cols.values()).toDF(*output_names, *new_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal from JSON, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def collect_training_sample(
    docs: DataFrame, fraction: Column | float, max_rows: int, **columns: Column
) -> pa.Table:
    """Collect ``columns`` for a ``fraction`` of the documents, up to ``max_rows``, in deterministic shuffled order.

    The sample is deduplicated so that frequently repeated texts do not dominate it.
    """
    sampled_df = docs.where(uniform("doc_id", "text") < fraction).select(
        *alias_columns(draw=xxhash64("text"), **columns)
    )
    return sampled_df.distinct().orderBy("draw", *columns).limit(max_rows).toArrow()


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a getter for use in tasks.

    Only the fields are broadcast; the class is serialised with the task, so it need not be installed on executors.
    """
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a sorted partition by its integer ``keys``, yielding each key with its record batches."""

    def split_batches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(key_values[start].tolist()), batch.slice(start, end - start)

    return (
        (key, (batch_slice for _, batch_slice in group))
        for key, group in groupby(split_batches(), key=lambda item: item[0])
    )
