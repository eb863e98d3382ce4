"""Distributed greedy set cover that makes exactly the same picks as the sequential algorithm.

A candidate set (``choice``) is a safe pick if it ranks first for all of its uncovered items: no overlapping
candidate can be picked before it, so it will be picked with its current gain. Safe picks can therefore be
made in any order and in parallel.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from floorwave.algorithms.bounded import (
    MAX_ROWS_PER_TASK,
    solve_groups,
    split_by_group_size,
)
from floorwave.algorithms.ordering import OrderedGroups
from floorwave.runtime import (
    Stage,
    join_hot,
    materialize,
    alias_columns,
    release_staged_tables,
    scratch,
    stage_table,
)
from floorwave.settings import Keys


def greedy_cover(
    covers: DataFrame, group_cols: Keys, max_task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """For each group, repeatedly pick the ``choice`` that covers the most uncovered items.

    Ties go to the smallest ``choice``. ``covers`` has one row per ``choice`` and ``item`` it covers. The result
    has one row per pick: ``pick_no``, ``choice``, its ``gain`` and the cumulative ``covered`` count. Groups of
    up to ``max_task_rows`` rows are solved in a single task. Larger groups are first reduced iteratively, with
    many picks per iteration.
    """
    small_df, large_df = split_by_group_size(
        materialize(covers), group_cols, max_task_rows
    )
    picks_df = _solve_cover_blocks(small_df, group_cols)
    unordered_pick_dfs = []
    uncovered_df = large_df
    if large_df is None:
        return picks_df
    while large_df is not None:
        with scratch() as stage:
            safe_picks_df = stage_table(
                _find_safe_picks(large_df, group_cols, max_task_rows, stage)
            )
        covered_df = large_df.join(
            safe_picks_df, [*group_cols, "choice"], "left_semi"
        ).drop("choice")
        previous_df = uncovered_df
        uncovered_df = stage_table(
            large_df.join(covered_df, [*group_cols, "item"], "left_anti")
        )
        release_staged_tables(previous_df)
        small_df, large_df = split_by_group_size(
            uncovered_df, group_cols, max_task_rows
        )
        unordered_pick_dfs += (
            [safe_picks_df]
            if small_df.isEmpty()
            else [
                safe_picks_df,
                stage_table(
                    _solve_cover_blocks(small_df, group_cols).select(
                        *safe_picks_df.columns
                    )
                ),
            ]
        )
    # Gains are non-increasing and ties are broken by choice, so this sort restores the sequential pick order.
    ordered = OrderedGroups.of(
        reduce(DataFrame.union, unordered_pick_dfs),
        group_cols,
        [-col("gain"), "choice"],
    )
    numbered_df = ordered.with_running_sums(pick_no=lit(1), covered=col("gain")).rows()
    return picks_df.unionByName(
        numbered_df.withColumn("pick_no", col("pick_no").cast("int"))
    )


def _find_safe_picks(
    covers: DataFrame, group_cols: Keys, max_task_rows: int, stage: Stage
) -> DataFrame:
    """Return the choices that rank first for all their items, plus subsequent safe picks within each item block."""
    choice_keys = [*group_cols, "choice"]
    item_keys = [*group_cols, "item"]
    candidates_df = stage(
        join_hot(
            covers,
            covers.groupBy(*choice_keys).agg(*alias_columns(gain="count(*)")),
            choice_keys,
        )
    )
    items_df = stage(
        candidates_df.groupBy(*item_keys).agg(
            *alias_columns(best="min(struct(-gain AS loss, choice))", offers="count(*)")
        )
    )
    best_counts_df = items_df.groupBy(
        *group_cols, *alias_columns(choice="best.choice", gain="-best.loss")
    ).count()
    ordered = OrderedGroups.of(
        items_df.where(col("offers") <= max_task_rows), group_cols, ["item"]
    )
    blocks_df = (
        ordered.with_running_sums(rows=col("offers"))
        .rows()
        .selectExpr(*item_keys, f"rows div {max_task_rows} AS block")
    )
    block_picks_df = _solve_cover_blocks(
        join_hot(candidates_df, blocks_df, item_keys),
        [*group_cols, "block"],
        whole_gain="gain",
    )
    return (
        best_counts_df.where("count = gain")
        .drop("count")
        .union(block_picks_df.select(*choice_keys, "gain"))
        .distinct()
    )


def _solve_cover_blocks(
    covers: DataFrame, block_keys: Keys, whole_gain: str = "0L"
) -> DataFrame:
    schema = covers.select(
        *alias_columns(pick_no="0", choice="choice", gain="0L", covered="0L")
    ).schema.toNullable()
    with_gain_df = covers.withColumn("whole_gain", expr(whole_gain))
    return solve_groups(
        with_gain_df,
        block_keys,
        ["choice", "item", "whole_gain"],
        _pick_greedily,
        schema,
    )


def _pick_greedily(covers: list[tuple]) -> Iterator[tuple]:
    """Yield a block's safe picks. If a choice also has items in other blocks, its local items stay unresolved."""
    items_by_choice = defaultdict(set)
    total_gains = {}
    for choice, item, whole_gain in covers:
        items_by_choice[choice].add(item)
        total_gains[choice] = whole_gain
    external_gains = {
        choice: max(total_gains[choice] - len(items), 0)
        for choice, items in items_by_choice.items()
    }
    # Lazy greedy: gains never increase, so the top of the heap is the best choice if its stored gain is current.
    heap = sorted(
        (-len(items) - external_gains[choice], choice)
        for choice, items in items_by_choice.items()
    )
    covered, unresolved, pick_no = set(), set(), 0
    while heap:
        stored_gain, choice = heapq.heappop(heap)
        items_by_choice[choice] = items = items_by_choice[choice] - covered
        if not items:
            continue
        if (gain := len(items) + external_gains[choice]) != -stored_gain:
            heapq.heappush(heap, (-gain, choice))
        elif external_gains[choice] or items & unresolved:
            unresolved |= items
        else:
            covered |= items
            pick_no += 1
            yield pick_no, choice, gain, len(covered)
