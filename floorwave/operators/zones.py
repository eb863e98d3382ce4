"""Spatial analysis of weak points: connected zones, shortest paths to coverage and access point placement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, xxhash64

from floorwave.algorithms.components import connected_components
from floorwave.algorithms.cover import greedy_cover
from floorwave.algorithms.neighbours import join_nearby
from floorwave.algorithms.paths import find_nearest_origins
from floorwave.functions.geometry import grid_cell
from floorwave.operators.points import aggregate_best_signal
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    POSITION_KEY,
    POINT_KEY,
    SITE_KEY,
    Thresholds,
)

# Side length of the square tiles that partition the shortest-path search.
TILE_SIDE = 128

_POINT_STRUCT_SQL = "struct(site_id, ssid, x, y)"
_NEIGHBOUR_STRUCT_SQL = "struct(site_id, ssid, near_x AS x, near_y AS y)"


def find_weak_zones(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per connected component of weak points, identified by its smallest (x, y).

    Points are adjacent when they are at most one unit apart, which excludes grid diagonals.
    """
    weak_points = materialize(
        aggregate_best_signal(samples).where(_is_weak(thresholds))
    )
    edges = join_nearby(
        weak_points, weak_points.select(*POINT_KEY), NETWORK_KEY, reach=1
    ).select(*alias_columns(node=_POINT_STRUCT_SQL, other=_NEIGHBOUR_STRUCT_SQL))
    components = connected_components(edges.where("node < other")).select(
        "node.*", "component"
    )
    return (
        weak_points.join(components, list(POINT_KEY), "left")
        .groupBy(
            *NETWORK_KEY,
            *alias_columns(
                zone_x="coalesce(component.x, x)", zone_y="coalesce(component.y, y)"
            )
        )
        .agg(
            *alias_columns(
                anchor_x="min(x)",
                anchor_y="min(struct(x, y)).y",
                point_count="count(*)",
                blind_count=count_if(col("best_signal") < thresholds.blind),
                min_signal="min(best_signal)",
                x_max="max(x)",
                y_min="min(y)",
                y_max="max(y)",
            )
        )
        .drop("zone_x", "zone_y")
    )


def compute_steps_to_coverage(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find each weak point's nearest point with normal coverage and the hop count to it via surveyed points.

    A hop is at most one unit long. Ties go to the smallest (x, y). If no target is reachable, both are null.
    """
    points = materialize(aggregate_best_signal(samples))
    weak_points = points.where(_is_weak(thresholds))
    tile_id = xxhash64(
        *NETWORK_KEY, grid_cell(col("x"), TILE_SIDE), grid_cell(col("y"), TILE_SIDE)
    )
    neighbours = join_nearby(
        weak_points,
        points.select(*POINT_KEY, (~_is_weak(thresholds)).alias("from_origin")),
        NETWORK_KEY,
        reach=1,
    )
    edges = neighbours.select(
        "from_origin",
        *alias_columns(
            district=tile_id, source=_NEIGHBOUR_STRUCT_SQL, target=_POINT_STRUCT_SQL
        )
    )
    shortest_paths = find_nearest_origins(edges.where("source != target")).select(
        "target.*",
        *alias_columns(moves="hops", target_x="origin.x", target_y="origin.y")
    )
    return weak_points.join(shortest_paths, list(POINT_KEY), "left")


def suggest_ap_placements(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, radius: float = 3
) -> DataFrame:
    """Select surveyed points for new access points by greedy set cover, so every weak point is within ``radius`` of one."""
    points = materialize(aggregate_best_signal(samples, SITE_KEY))
    weak_points = points.where(_is_weak(thresholds)).select(*POSITION_KEY)
    candidate_pairs = join_nearby(points, weak_points, SITE_KEY, radius)
    placements = greedy_cover(
        candidate_pairs.select(
            *SITE_KEY,
            *alias_columns(choice="struct(x, y)", item="struct(near_x, near_y)")
        ),
        SITE_KEY,
    )
    return join_hot(
        placements, weak_points.groupBy(*SITE_KEY).count(), SITE_KEY
    ).select(
        *SITE_KEY,
        "pick_no",
        "choice.*",
        *alias_columns(new_points="gain", remaining_points="count - covered")
    )


def _is_weak(thresholds: Thresholds) -> Column:
    return col("best_signal") < thresholds.weak
