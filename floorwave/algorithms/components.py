"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from floorwave.algorithms.bounded import MAX_ROWS_PER_TASK, apply_per_block
from floorwave.runtime import (
    materialize,
    alias_columns,
    release_staged_tables,
    stage_table,
)


def connected_components(
    links: DataFrame, block_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by a representative node.

    ``links`` has the columns ``node`` and ``other``, which share a type in which nearby nodes sort together.
    Union-find first runs on each sorted block of edges, which resolves nearly all components. Graph
    contraction then merges only the components that share a node across blocks.
    """
    sorted_edges_df = links.repartitionByRange("node", "other").sortWithinPartitions(
        "node"
    )
    local_labels_df = materialize(_union_find_per_block(sorted_edges_df, block_rows))
    labels_df = local_labels_df.groupBy("node").agg(
        *alias_columns(component="min(component)")
    )
    cross_block_df = (
        local_labels_df.toDF("node", "other")
        .join(labels_df, "node")
        .where("other != component")
    )
    return _relabel(
        labels_df,
        _contract_graph(
            cross_block_df.select("component", "other").toDF("node", "other"),
            block_rows,
        ),
    )


def _contract_graph(
    links: DataFrame, block_rows: int, depth: int = 0
) -> DataFrame | None:
    """Find components by randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each node merges into the neighbour with the lowest hash. This removes a constant fraction of the nodes,
    so even a long chain fits into one block after a logarithmic number of iterations. Returns None if there
    are no edges.
    """
    links = stage_table(links.distinct())
    num_edges = links.count()
    if num_edges <= block_rows:
        return (
            _union_find_per_block(links.coalesce(1), block_rows) if num_edges else None
        )
    min_hash_node = expr(
        f"if(xxhash64(node, {depth}) <= xxhash64(other, {depth}), node, other)"
    )
    representatives_df = stage_table(
        links.select(
            explode(array("node", "other")).alias("node"), min_hash_node.alias("leader")
        )
        .groupBy("node")
        .agg(*alias_columns(component=f"min_by(leader, xxhash64(leader, {depth}))"))
    )
    contracted_edges_df = (
        links.join(representatives_df.toDF("node", "a"), "node")
        .join(representatives_df.toDF("other", "b"), "other")
        .where("a != b")
        .select(*alias_columns(node="least(a, b)", other="greatest(a, b)"))
    )
    components_df = stage_table(
        _relabel(
            representatives_df,
            _contract_graph(contracted_edges_df, block_rows, depth + 1),
        )
    )
    release_staged_tables(links, representatives_df)
    return components_df


def _relabel(labels_df: DataFrame, mapping_df: DataFrame | None) -> DataFrame:
    if mapping_df is None:
        return labels_df
    joined_df = labels_df.join(
        mapping_df.toDF("component", "merged"), "component", "left"
    )
    return joined_df.select(
        "node", *alias_columns(component="coalesce(merged, component)")
    )


def _union_find_per_block(links: DataFrame, block_rows: int) -> DataFrame:
    return apply_per_block(
        links,
        _union_find,
        links.toDF("node", "component").schema.toNullable(),
        block_rows,
    )


def _union_find(links: tuple) -> Iterator[tuple]:
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            grandparent = parents[parent]
            parents[node] = grandparent
            node = grandparent
        return node

    for edge in links:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return ((node, find_root(node)) for node in list(parents))
