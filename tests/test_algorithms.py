"""Test the distributed algorithms against brute-force references, on the code paths for small and oversized groups."""

import math
import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, zeroifnull

from floorwave.algorithms.bounded import solve_groups
from floorwave.algorithms.colouring import stable_colouring
from floorwave.algorithms.components import connected_components
from floorwave.algorithms.cover import greedy_cover
from floorwave.algorithms.linear import conjugate_gradient
from floorwave.algorithms.neighbours import join_nearby, self_join_pairs
from floorwave.algorithms.ordering import OrderedGroups, top_n_per_group
from floorwave.algorithms.paths import find_nearest_origins
from tests import brute_force
from tests.support import assert_rows_equal, group_by_prefix, collect_sorted


def test_lag_and_running_sums_span_partitions_of_skewed_group(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), n, rng.choice([None, 1, 2, 3]))
        for n in range(600)
    ]
    ordered = OrderedGroups.of(
        spark.createDataFrame(rows, "g string, n int, v int"), ["g"], [-col("n")]
    )
    result = ordered.with_previous(before="v").with_running_sums(
        rank=lit(1), total=zeroifnull("before")
    )

    expected = []
    for (group,), members in group_by_prefix(reversed(rows), 1).items():
        lagged_values = [None, *(value for _, value in members)]
        totals = accumulate(value or 0 for value in lagged_values)
        expected += [
            (group, *member, lagged_values[n], n + 1, total)
            for n, (member, total) in enumerate(zip(members, totals))
        ]
    assert_rows_equal(result.rows(), expected)
    assert ordered.sliced.where("g = 'hot'").select("_slice").distinct().count() >= 5


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_apply_per_group_passes_rows_as_sorted_tuples(spark):
    df = spark.createDataFrame(
        [(1, (2, "b")), (1, (1, None)), (2, (3, "c"))],
        "g int, item struct<n int, s string>",
    )
    result_df = solve_groups(
        df, ["g"], ["item"], lambda items, g: [(f"{g}: {items}",)], "text string", "g"
    )
    assert_rows_equal(
        result_df, [(1, "1: [((1, None),), ((2, 'b'),)]"), (2, "2: [((3, 'c'),)]")]
    )


@pytest.mark.parametrize("block_rows", [256, 3])
@pytest.mark.parametrize(("reach", "square"), [(1, True), (1, False), (2.5, False)])
def test_join_nearby_returns_exactly_the_pairs_within_radius(
    spark, reach, square, block_rows
):
    rng = random.Random(2)
    points = {
        (rng.randrange(2), rng.randint(-16, 16) / 4, rng.randint(-30, 30) / 10)
        for _ in range(150)
    }
    points |= {
        (0, -1e-17, 0.0),
        (0, 1.0, 0.0),
        (0, 1e300, 0.0),
        (0, 1e300, 1.0),
        (0, -1e300, 0.0),
    }
    points_df = spark.createDataFrame(list(points), "g int, x double, y double")
    distance = (
        (lambda p, q: max(abs(p[1] - q[1]), abs(p[2] - q[2]))) if square else math.dist
    )
    expected = [
        (*p, *q[1:])
        for p in points
        for q in points
        if p[0] == q[0] and distance(p, q) <= reach
    ]
    assert_rows_equal(
        join_nearby(points_df, points_df, ["g"], reach, square, block_rows), expected
    )


def test_self_join_emits_each_pair_once_for_skewed_key(spark):
    rows = [(1, n, -n) for n in range(40)] + [(2, 1, 0), (2, 2, 0), (3, 1, 0)]
    pairs_df = self_join_pairs(
        spark.createDataFrame(rows, "k int, m int, v int"), ["k"], "m", block_rows=7
    )
    assert_rows_equal(
        pairs_df, [(*a, *b[1:]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    )


@pytest.mark.parametrize("block_rows", [10_000, 12])
def test_connected_components_on_chain_star_and_random_edges(spark, block_rows):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1100)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    labels = collect_sorted(
        connected_components(
            spark.createDataFrame(edges, "node int, other int"), block_rows
        ),
        "component",
        "node",
    )
    components = {
        component: frozenset(node for (node,) in nodes)
        for (component,), nodes in group_by_prefix(labels, 1).items()
    }
    assert set(components.values()) == brute_force.components(edges)
    assert all(component in nodes for component, nodes in components.items())
    assert len(labels) == len({node for edge in edges for node in edge})


@pytest.mark.parametrize(("district_side", "block_rows"), [(100, 10_000), (6, 50)])
def test_find_nearest_origins_on_grid_with_obstacles(spark, district_side, block_rows):
    rng = random.Random(4)
    cells = {x * 100 + y for x in range(12) for y in range(10) if rng.random() < 0.7}
    origins = set(rng.sample(sorted(cells), 3))
    edges = [
        (cell + step, cell)
        for cell in cells - origins
        for step in (-100, -1, 1, 100)
        if cell + step in cells
    ]
    nearest = {origin: (0, origin) for origin in origins}
    for _ in cells:
        for source, target in edges:
            if source in nearest:
                nearest[target] = min(
                    nearest.get(target, (math.inf,)),
                    (nearest[source][0] + 1, nearest[source][1]),
                )

    edge_rows = [
        (source, target, source in origins, target // 100 // district_side)
        for source, target in edges
    ]
    edges_df = spark.createDataFrame(
        edge_rows, "source int, target int, from_origin boolean, district int"
    )
    assert_rows_equal(
        find_nearest_origins(edges_df, block_rows),
        [(cell, *path) for cell, path in nearest.items() if cell not in origins],
    )


@pytest.mark.parametrize("task_rows", [10_000, 30])
def test_greedy_cover_matches_sequential_algorithm(spark, task_rows):
    rng = random.Random(5)
    groups = {
        group: {
            f"c{n}": set(rng.sample(range(num_items), rng.randint(1, 5)))
            for n in range(num_choices)
        }
        for group, num_choices, num_items in [(1, 40, 50), (2, 25, 12), (3, 4, 6)]
    }
    # Evenly spaced overlapping sets all tie on gain, so each selection depends on the previous one.
    groups[4] = {f"c{n:02d}": {n, n + 1, n + 2} for n in range(30)}
    rows = [
        (group, choice, item)
        for group, sets in groups.items()
        for choice in sets
        for item in sets[choice]
    ]
    selected_df = greedy_cover(
        spark.createDataFrame(rows, "g int, choice string, item int"), ["g"], task_rows
    )
    assert_rows_equal(
        selected_df,
        [
            (group, *selection)
            for group, sets in groups.items()
            for selection in brute_force.greedy_set_cover(sets)
        ],
    )


@pytest.mark.parametrize("task_rows", [10_000, 20])
def test_stable_colouring_is_locally_optimal(spark, task_rows):
    rng = random.Random(6)
    locations = {
        (g, member): set(rng.sample(range(25), 3))
        for g, num_members in [(1, 24), (2, 4)]
        for member in range(num_members)
    }
    rows = [
        (*member, location) for member in locations for location in locations[member]
    ]
    assignments = collect_sorted(
        stable_colouring(
            spark.createDataFrame(rows, "g int, member int, place int"),
            ["g"],
            3,
            task_rows,
        )
    )
    assert [row[:2] for row in assignments] == sorted(locations)
    for group, member, colour, overlaps, conflicts in assignments:
        costs = [0, 0, 0]
        for other in assignments:
            if other[0] == group and other[1] != member:
                costs[other[2]] += len(locations[group, member] & locations[other[:2]])
        assert (overlaps, conflicts, conflicts) == (
            sum(costs),
            costs[colour],
            min(costs),
        )


def test_conjugate_gradient_solves_systems_converging_at_different_iterations(spark):
    rows = [(1, 2.0, 4.0), (1, 5.0, 1.0), (1, 9.0, -3.0), (2, 4.0, 2.0), (3, 7.0, 0.0)]
    equations_df = spark.createDataFrame(
        rows, "system int, weight double, residual double"
    )
    solution_df = conjugate_gradient(
        equations_df,
        ["system"],
        lambda state_df: state_df.withColumn("product", expr("weight * direction")),
    )
    assert_rows_equal(
        solution_df,
        [(system, weight, np.divide(value, weight)) for system, weight, value in rows],
    )
