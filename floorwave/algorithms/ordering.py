"""Ranks, running sums and lag values within groups of any size.

A regular window sorts an entire group in one task. To avoid that skew, rows are range-partitioned on the
group and sort keys into slices of similar size, the window runs within each slice, and a small broadcast
table carries state from one slice of a group to the next. Each slice remains one partition, so the output
is already sorted and can be written without another sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from floorwave.runtime import materialize, alias_columns, stage_table
from floorwave.settings import Keys

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted, range-partitioned groups that support adding columns computed from preceding rows."""

    sliced: DataFrame
    group: Keys
    order: SortOrder
    slice_count: int

    @classmethod
    def of(cls, df: DataFrame, group_keys: Keys, order_by: SortOrder) -> Self:
        """Range-partition ``df``. ``order_by`` is ascending (negate a number to reverse it) and must have no ties."""
        # Range boundaries vary between executions, so materialize the result before reusing it.
        sliced = materialize(
            df.repartitionByRange(*group_keys, *order_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
        count = sliced.rdd.getNumPartitions()
        return cls(
            (
                sliced.repartitionById(count, "_slice")
                if count > 1
                else sliced.coalesce(1)
            ),
            group_keys,
            order_by,
            count,
        )

    def with_running_sums(self, **values: Column) -> Self:
        """Add a per-group running sum for each named non-null expression, including the current row."""
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._with_carry(
            summary={name: F.sum(value) for name, value in values.items()},
            carry={name: F.sum(name).over(preceding_slices) for name in values},
        )
        sums = {
            name: F.sum(value).over(running_window) + zeroifnull(f"_carry.{name}")
            for name, value in values.items()
        }
        return replace(self, sliced=df.withColumns(sums).drop("_carry"))

    def with_previous(self, **columns: str) -> Self:
        """Add each column's value from the previous row under the given name; null for a group's first row."""
        df = self._with_carry(
            summary={
                name: max_by(column, struct(*self.order))
                for name, column in columns.items()
            },
            carry={name: lag(name).over(self._slices()) for name in columns},
        )
        previous = coalesce(
            lag(struct(*alias_columns(**columns))).over(self._within_slice()), "_carry"
        )
        return replace(
            self,
            sliced=df.withColumn("_carry", previous).select(
                *self.sliced.columns, "_carry.*"
            ),
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self.sliced.drop("_slice")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.group).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")

    def _with_carry(
        self, summary: dict[str, Column], carry: dict[str, Column]
    ) -> DataFrame:
        join_key = struct("_slice", *self.group)
        carry_df = (
            self.sliced.groupBy("_slice", *self.group)
            .agg(*alias_columns(**summary))
            .select(
                *alias_columns(
                    _part=join_key,
                    _carry=struct(*alias_columns(**carry)),
                    _nth=row_number().over(self._slices()),
                )
            )
            .where("_nth > 1")
        )
        if self.slice_count <= 1:
            return self.sliced.withColumn(
                "_carry", lit(None).cast(carry_df.schema["_carry"].dataType)
            )
        # Only a slice's first group can start in an earlier slice, so there is at most one carry row per partition.
        return self.sliced.join(
            broadcast(carry_df), join_key == col("_part"), "left"
        ).drop("_part", "_nth")


def with_rank(
    df: DataFrame, group_keys: Keys, order_by: SortOrder, output_col: str = "rank_no"
) -> DataFrame:
    """Add a 1-based rank within each group, ascending by ``order_by``. The output is sorted by group and rank."""
    return (
        OrderedGroups.of(df, group_keys, order_by)
        .with_running_sums(**{output_col: lit(1)})
        .rows()
    )


def union_with_row_numbers(
    inputs: Sequence[tuple[DataFrame, SortOrder]], output_col: str
) -> DataFrame:
    """Union the inputs and add a 1-based row number, ordered by input and then by its ascending sort keys.

    Prefer this to :func:`with_rank` for wide rows: they are shuffled once and stored compressed, but the output
    may not be sorted. Each input is read twice, first to compute its range boundaries.
    """
    position_cols = alias_columns(
        _slice=spark_partition_id(), _place=monotonically_increasing_id()
    )
    sorted_dfs = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select("*", lit(index).alias("_part"), *position_cols)
        for index, (df, order_by) in enumerate(inputs)
    )
    # Range boundaries vary between executions, so stage the result before reusing it.
    staged_df = stage_table(reduce(DataFrame.unionByName, sorted_dfs))
    keys = ["_part", "_slice"]
    # One row per partition; _place values are consecutive within a partition.
    partition_stats = staged_df.groupBy(*keys).agg(
        *alias_columns(size="count(*)", last="max(_place)")
    )
    offsets = partition_stats.select(
        *keys,
        *alias_columns(_shift=F.sum("size").over(Window.orderBy(*keys)) - col("last")),
    )
    return staged_df.join(broadcast(offsets), keys).select(
        *inputs[0][0].columns, *alias_columns(**{output_col: "_place + _shift"})
    )


def top_n_per_group(
    df: DataFrame,
    group_keys: Keys,
    order_by: SortOrder,
    n: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based rank.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    ranked_df = df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return ranked_df.where(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("bigint")
    )
