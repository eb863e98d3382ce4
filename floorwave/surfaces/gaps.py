"""Fill the unmeasured cells of a site's grid by Laplace interpolation: each is the mean of its edge-adjacent cells."""

from pyspark.sql import DataFrame

from floorwave.algorithms.laplace import TILE_SIDE, TOLERANCE, solve_laplace
from floorwave.operators.points import aggregate_best_signal
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import SITE_KEY


def fill_grid_gaps(
    samples: DataFrame,
    runs: DataFrame,
    tile_side: int = TILE_SIDE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return every cell of each site's largest planned grid with its best signal ``z``, ``measured`` or interpolated.

    The relative error of an interpolated cell is at most a small multiple of ``tolerance``.
    """
    grid_sizes = runs.groupBy(*SITE_KEY).agg(
        *alias_columns(
            width="bigint(max(grid_width))", height="bigint(max(grid_height))"
        )
    )
    measured_cells = materialize(
        aggregate_best_signal(samples.where("x = floor(x) AND y = floor(y)"), SITE_KEY)
        .transform(join_hot, grid_sizes, SITE_KEY)
        .where("x BETWEEN 1 AND width AND y BETWEEN 1 AND height")
        .select(
            "width",
            "height",
            *alias_columns(
                grid="site_id",
                x="bigint(x) - 1",
                y="bigint(y) - 1",
                value="best_signal",
            )
        )
    )
    cell_exprs = "grid AS site_id", "int(x + 1) AS x", "int(y + 1) AS y", "value AS z"
    filled_cells = solve_laplace(measured_cells, tile_side, tolerance)
    return measured_cells.selectExpr(*cell_exprs, "true AS measured").union(
        filled_cells.selectExpr(*cell_exprs, "false AS measured")
    )
