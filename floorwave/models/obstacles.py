"""Infer walls and shielded areas from signal loss that is unexplained by distance and common to many access points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from floorwave.algorithms.components import connected_components
from floorwave.algorithms.neighbours import join_nearby
from floorwave.models.propagation import locate_access_points, with_residuals
from floorwave.operators.points import aggregate_mean_signal
from floorwave.runtime import materialize, alias_columns
from floorwave.settings import ACCESS_POINT_KEY, POSITION_KEY

# Minimum loss, in percent of full signal, to classify a cell boundary as a wall or a cell as shielded.
WALL_LOSS = 5
SHIELD_LOSS = 8
MIN_ACCESS_POINTS = 3
# Minimum fraction of access points that must each show at least half of the loss threshold.
MIN_AGREEMENT = 0.7
MIN_WALL_LENGTH = 2


def infer_obstacles(samples: DataFrame) -> DataFrame:
    """Return each site's obstacles with their mean ``loss`` and supporting evidence.

    A ``wall`` runs along a grid axis from ``x_from``, ``y_from`` to ``x_to``, ``y_to``; for a
    ``shielded_area`` these are the corners of its bounding box. ``size`` is the wall length or the cell count.
    """
    points = materialize(aggregate_mean_signal(samples, ACCESS_POINT_KEY))
    cells = materialize(
        with_residuals(points, locate_access_points(points))
        .groupBy("site_id", "bssid", *alias_columns(x="rint(x)", y="rint(y)"))
        .agg(
            *alias_columns(
                residual="avg(residual)", est_x="avg(est_x)", est_y="avg(est_y)"
            )
        )
    )
    cell_losses = cells.selectExpr(
        *POSITION_KEY,
        "'cell' AS shape",
        "-residual AS loss",
        f"{SHIELD_LOSS} AS needed",
    )
    segments = materialize(
        cell_losses.unionByName(_compute_excess_losses(cells, "x"))
        .unionByName(_compute_excess_losses(cells, "y"))
        .groupBy(*POSITION_KEY, "shape", "needed")
        .agg(
            *alias_columns(
                loss="avg(loss)",
                ap_count="count(*)",
                agreement="avg(int(loss >= needed / 2))",
            )
        )
        .where(
            f"loss >= needed AND ap_count >= {MIN_ACCESS_POINTS} AND agreement >= {MIN_AGREEMENT}"
        )
    )
    return _merge_adjacent_segments(segments).where(
        f"kind != 'wall' OR size >= {MIN_WALL_LENGTH}"
    )


def _compute_excess_losses(cells: DataFrame, axis: str) -> DataFrame:
    """Compute the residual loss between adjacent cells along ``axis``, moving away from each access point."""
    next_cells = cells.select(
        "bssid", *POSITION_KEY, *alias_columns(next_residual="residual")
    ).withColumn(axis, col(axis) - 1)
    shape = "wall_along_y" if axis == "x" else "wall_along_x"
    loss = f"(residual - next_residual) * signum({axis} - est_{axis})"
    boundaries = cells.join(next_cells, ["bssid", *POSITION_KEY]).withColumn(
        axis, col(axis) + 0.5
    )
    return boundaries.selectExpr(
        *POSITION_KEY,
        f"'{shape}' AS shape",
        f"{loss} AS loss",
        f"{WALL_LOSS} AS needed",
    )


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge cells that share a side, and adjacent collinear wall segments, using connected components."""
    segment_key = ["site_id", "shape", "x", "y"]
    edges = (
        join_nearby(
            segments.select(*segment_key),
            segments.select(*segment_key),
            ["site_id", "shape"],
            reach=1,
        )
        .where(
            "(x < near_x AND shape != 'wall_along_y') OR (y < near_y AND shape != 'wall_along_x')"
        )
        .select(
            *alias_columns(
                node="struct(site_id, shape, x, y)",
                other="struct(site_id, shape, near_x AS x, near_y AS y)",
            )
        )
    )
    # A wall lies on the boundary between two grid cells and has zero thickness.
    half_x, half_y = (
        expr(f"if(shape = '{wall_shape}', 0, 0.5d)")
        for wall_shape in ("wall_along_y", "wall_along_x")
    )
    return (
        segments.join(
            connected_components(edges).select("node.*", "component"),
            segment_key,
            "left",
        )
        .groupBy(
            "site_id",
            "shape",
            *alias_columns(
                component="coalesce(component, struct(site_id, shape, x, y))"
            ),
        )
        .agg(
            *alias_columns(
                kind="if(shape = 'cell', 'shielded_area', 'wall')",
                x_from=F.min("x") - half_x,
                y_from=F.min("y") - half_y,
                x_to=F.max("x") + half_x,
                y_to=F.max("y") + half_y,
                size="count(*)",
                loss="avg(loss)",
                ap_count="max(ap_count)",
                agreement="avg(agreement)",
            )
        )
        .drop("shape", "component")
    )
