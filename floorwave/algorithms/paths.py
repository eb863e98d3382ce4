"""Multi-source shortest paths by hop count."""

import heapq
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from floorwave.algorithms.bounded import MAX_ROWS_PER_TASK, apply_per_block
from floorwave.runtime import (
    materialize,
    alias_columns,
    release_staged_tables,
    spread,
    stage_table,
)


def find_nearest_origins(
    links: DataFrame, block_size: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each reachable ``target`` with its ``hops`` from the nearest ``origin`` (the smallest on a tie).

    ``links`` is an edge list with ``source``, ``target``, ``from_origin`` (whether the source is an origin)
    and ``district``, a partition key that co-locates neighbouring edges. Each iteration searches every
    district exhaustively, one block of edges at a time, and only districts whose paths can still improve stay
    active. The iteration count therefore depends on how many boundaries a path crosses, not on its length.
    """
    links = materialize(
        links.withColumn(
            "start", expr("if(from_origin, struct(0 AS hops, source AS origin), NULL)")
        )
    )
    schema = links.select("target", *alias_columns(path="start")).schema.toNullable()
    paths = None
    active_districts = None
    active_links = links
    while True:
        partitioned_links = spread(active_links, "district").sortWithinPartitions(
            "district", "source"
        )
        new_paths = apply_per_block(
            partitioned_links.select("source", "target", "start"),
            _find_shortest_paths,
            schema,
            block_size,
        )
        candidate_paths = new_paths if paths is None else new_paths.unionByName(paths)
        previous_paths = paths
        paths = stage_table(
            candidate_paths.groupBy("target").agg(*alias_columns(path="min(path)"))
        )
        release_staged_tables(previous_paths, active_districts)
        links_with_paths = (
            links.join(paths.toDF("source", "reached"), "source", "left")
            .withColumn("start", coalesce("start", "reached"))
            .join(paths, "target", "left")
        )
        relaxable_links = links_with_paths.where(
            "start IS NOT NULL AND (path IS NULL OR struct(start.hops + 1 AS hops, start.origin) < path)"
        )
        if relaxable_links.isEmpty():
            return paths.select("target", "path.*")
        active_districts = stage_table(relaxable_links.select("district").distinct())
        active_links = links_with_paths.join(active_districts, "district", "left_semi")


def _find_shortest_paths(links: tuple) -> Iterable[tuple]:
    adjacency, queue = defaultdict(list), []
    for source, target, start in links:
        adjacency[source].append(target)
        if start:
            queue.append((start[0] + 1, start[1], target))
    heapq.heapify(queue)
    shortest_paths = {}
    while queue:
        hops, origin, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = hops, origin
            for target in adjacency[node]:
                heapq.heappush(queue, (hops + 1, origin, target))
    return shortest_paths.items()
