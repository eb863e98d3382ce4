"""Graph colouring by local search, to reduce conflicts between same-colour members that share a place."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64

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


def stable_colouring(
    presence: DataFrame,
    group_cols: Keys,
    colours: int,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Assign each ``member`` a zero-based ``colour`` such that none can reduce its conflicts by switching.

    ``presence`` has one row per ``member`` and ``place``. In the result, ``meetings`` counts the other members
    at each of a member's places, and ``clashes`` counts those with the same colour. Initial colours are
    hash-based, and every change reduces the total conflict count, so the search terminates. Groups of up to
    ``max_task_rows`` rows are solved in a single task; larger ones iteratively, in blocks of that size.
    """
    initial_colour = pmod(xxhash64("member"), colours).cast("int")
    small_df, large_df = split_by_group_size(
        materialize(presence).withColumn("colour", initial_colour),
        group_cols,
        max_task_rows,
    )
    assignments_df = _recolour_blocks(
        small_df.selectExpr("*", "array_repeat(0L, 0) AS costs"), group_cols, colours
    )
    if large_df is not None:
        assignments_df = assignments_df.unionByName(
            _recolour_iteratively(
                stage_table(large_df), group_cols, colours, max_task_rows
            )
        )
    metric_cols = alias_columns(
        meetings="aggregate(costs, 0L, (total, cost) -> total + cost)",
        clashes="costs[colour]",
    )
    return assignments_df.select(*group_cols, "member", "colour", *metric_cols)


def _recolour_iteratively(
    presence: DataFrame, group_cols: Keys, colours: int, max_task_rows: int
) -> DataFrame:
    """Compute each member's conflicts per colour (``costs``) and recolour members until none can improve.

    A member that could improve in any iteration (``was_restless``) stays active in later ones, because it is
    the most likely to change again.
    """
    member_keys = [*group_cols, "member"]
    place_keys = [*group_cols, "place"]
    assignments_df = (
        presence.select(*member_keys, "colour")
        .distinct()
        .withColumn("was_restless", lit(False))
    )
    presence = presence.drop("colour")
    colour_counts = array(
        *(expr(f"count_if(colour = {colour})") for colour in range(colours))
    )
    costs = array(
        *(
            expr(f"sum(tally[{colour}] - int(colour = {colour}))")
            for colour in range(colours)
        )
    )
    while True:
        coloured_df = join_hot(presence, assignments_df, member_keys)
        scored_df = stage_table(
            join_hot(
                coloured_df,
                coloured_df.groupBy(*place_keys).agg(colour_counts.alias("tally")),
                place_keys,
            )
            .groupBy(*assignments_df.columns)
            .agg(*alias_columns(costs=costs, places="count(*)", home="min(place)"))
            .withColumn("is_content", expr("costs[colour] = array_min(costs)"))
            .withColumn("was_restless", expr("was_restless OR NOT is_content"))
        )
        release_staged_tables(assignments_df)
        if scored_df.where("NOT is_content").isEmpty():
            return scored_df.select(*member_keys, "colour", "costs")
        with scratch() as stage:
            blocks_df = _build_independent_blocks(
                presence,
                scored_df.where("was_restless"),
                group_cols,
                max_task_rows,
                stage,
            )
            updates_df = _recolour_blocks(
                blocks_df, [*group_cols, "block"], colours
            ).select(*member_keys, *alias_columns(new_colour="colour"))
            colour = alias_columns(colour="coalesce(new_colour, colour)")
            assignments_df = stage_table(
                scored_df.join(updates_df, member_keys, "left").select(
                    *member_keys, *colour, "was_restless"
                )
            )
        release_staged_tables(scored_df)


def _build_independent_blocks(
    presence: DataFrame,
    members_df: DataFrame,
    group_cols: Keys,
    max_task_rows: int,
    stage: Stage,
) -> DataFrame:
    """Partition neighbouring members into blocks with disjoint places, so they can be recoloured in parallel.

    A place claimed by several blocks is assigned to the first, and its members from later blocks are deferred.
    Only places shared within a block and each member's ``home`` are kept, so a member with more places than
    the block size needs just one row.
    """
    member_keys = [*group_cols, "member"]
    place_keys = [*group_cols, "place"]
    ordered = OrderedGroups.of(members_df, group_cols, ["is_content", "home", "member"])
    cumulative_df = ordered.with_running_sums(rows=col("places")).rows()
    blocks_df = stage(
        join_hot(
            presence,
            cumulative_df.withColumn("block", expr(f"rows div {max_task_rows}")),
            member_keys,
        )
    )
    block_counts_df = blocks_df.groupBy(*place_keys, "block").agg(
        *alias_columns(crowd="count(*)")
    )
    owners_df = block_counts_df.groupBy(*place_keys).agg(
        *alias_columns(owner="min(block)", crowd="min_by(crowd, block)")
    )
    with_owner_df = stage(join_hot(blocks_df, owners_df, place_keys))
    deferred_df = with_owner_df.where("owner != block").select(*member_keys).distinct()
    return join_hot(
        with_owner_df.where("crowd > 1 OR place = home"),
        deferred_df,
        member_keys,
        "left_anti",
    )


def _recolour_blocks(presence: DataFrame, block_keys: Keys, colours: int) -> DataFrame:
    schema = presence.select("member", "colour", "costs").schema.toNullable()
    value_cols = ["member", "place", "colour", "costs"]
    return solve_groups(
        presence, block_keys, value_cols, _recolour_sequentially, schema, lit(colours)
    )


def _recolour_sequentially(presence: list[tuple], colours: int) -> Iterator[tuple]:
    """Move each member to its lowest-cost colour until stable. Input costs include members outside the block."""
    counts_by_place = defaultdict(lambda: [0] * colours)
    counts_by_member = defaultdict(list)
    colour_by_member, costs_by_member = {}, {}
    for member, place, colour, costs in presence:
        colour_by_member[member], costs_by_member[member] = colour, costs
        counts_by_member[member].append(counts_by_place[place])
        counts_by_place[place][colour] += 1

    def compute_internal_costs(member) -> list[int]:
        costs = [sum(counts) for counts in zip(*counts_by_member[member])]
        costs[colour_by_member[member]] -= len(counts_by_member[member])
        return costs

    external_costs = {
        m: [a - b for a, b in zip(costs, compute_internal_costs(m))] or [0] * colours
        for m, costs in costs_by_member.items()
    }
    changed = True
    while changed:
        changed = False
        for member, current_colour in colour_by_member.items():
            costs_by_member[member] = costs = [
                a + b
                for a, b in zip(compute_internal_costs(member), external_costs[member])
            ]
            if min(costs) < costs[current_colour]:
                colour_by_member[member], changed = costs.index(min(costs)), True
                for colour_counts in counts_by_member[member]:
                    colour_counts[current_colour] -= 1
                    colour_counts[colour_by_member[member]] += 1
    return (
        (member, final_colour, costs_by_member[member])
        for member, final_colour in colour_by_member.items()
    )
