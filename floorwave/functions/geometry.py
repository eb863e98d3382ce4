"""Floor coordinates and the serpentine route over a floor's grid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    try_mod,
    when,
)

# Aggregate expressions for the bounding box of a set of positions.
EXTENT_AGGREGATES = {
    "x_min": "min(x)",
    "x_max": "max(x)",
    "y_min": "min(y)",
    "y_max": "max(y)",
}

# Cell indices are clamped to this magnitude so that adding offsets cannot overflow a bigint.
_MAX_CELL_INDEX = 1e18


def distance(x: str, y: str, other_x: str, other_y: str) -> Column:
    """Return the Euclidean distance between two pairs of coordinate columns."""
    return expr(f"hypot({x} - {other_x}, {y} - {other_y})")


def grid_cell(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the index of the grid cell that contains a coordinate along one axis."""
    return floor(
        greatest(
            least(coordinate / cell_size, lit(_MAX_CELL_INDEX)), lit(-_MAX_CELL_INDEX)
        )
    )


def route_position(
    step: Column, width: Column, height: Column
) -> tuple[Column, Column, Column]:
    """Return x, y and lap for a 0-based route step; all null if either grid dimension is below 1.

    The route traverses odd rows by ascending x and even rows by descending x, and restarts after the last row.
    """
    cell_count = when((width >= 1) & (height >= 1), width.cast("bigint") * height)
    step_in_lap = step % cell_count
    row = floor(try_divide(step_in_lap, width))
    offset = try_mod(step_in_lap, width)
    x = when(row % 2 == 0, offset + 1).otherwise(width - offset)
    return (
        x.cast("int"),
        (row + 1).cast("int"),
        (floor(step / cell_count) + 1).cast("int"),
    )


def route_step(x: Column, y: Column, width: Column, height: Column) -> Column:
    """Return the first-lap step located exactly at (x, y), or null if the position is off the grid."""
    on_grid = x.between(1, width) & y.between(1, height) & (x % 1 == 0) & (y % 1 == 0)
    column, row = floor(x), floor(y)
    return when(
        on_grid,
        (row - 1) * width + when(row % 2 == 1, column - 1).otherwise(width - column),
    )
