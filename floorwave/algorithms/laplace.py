"""Laplace solver for grids of any size: each free cell equals the mean of its 4-connected neighbours.

Uses conjugate gradient with a two-level additive Schwarz preconditioner. Each tile solves its overlapping
subdomain exactly, and a coarse bilinear grid propagates corrections across the whole domain. The iteration
count is therefore nearly independent of grid size, and a single-tile grid converges in one iteration. Each
tile is one row that stores its cells as arrays; each iteration performs one halo exchange.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, struct
from pyspark.sql.types import StructType

from floorwave.algorithms.bounded import apply_per_block, solve_groups
from floorwave.runtime import (
    join_hot,
    alias_columns,
    release_staged_tables,
    stage_table,
)

TILE_SIDE = 64
TOLERANCE = 1e-6
# Maximum number of coarse elements per axis. An element covers one tile, or more if needed to meet this limit.
COARSE_SIDE = 256

# Floor for the relative convergence test, as a fraction of the grid's largest value, so zeros can converge.
_EPSILON = 1e-9
# Per-tile state: neighbour count (0 unless the cell is free), solution, residual, search direction and correction.
_NUM_STATE_ARRAYS = 5
# Per-tile contributions to a coarse element: 4 dot products, 3 vectors over its corners, and a stiffness matrix.
_NUM_PARTIAL_SUMS = 4 + 3 * 4 + 4 * 4

_AXES = ("x", "width"), ("y", "height")
_TILE_COLUMNS = ["grid", "width", "height", "tile_x", "tile_y", "scale"]
# A tile sends its state to itself (columns = 0), and a correction patch starting at x, y to each overlapping tile.
_MESSAGE_SCHEMA = "to_x long, to_y long, columns long, x long, y long, data binary"


def solve_laplace(
    fixed_df: DataFrame, tile_side: int = TILE_SIDE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve for the ``value`` of each free cell, identified by zero-based ``x`` and ``y``.

    ``fixed_df`` has ``grid``, its ``width`` and ``height``, and the ``x``, ``y`` and ``value`` of its fixed cells.
    A grid has converged once no cell's relative change would exceed ``tolerance``.
    """
    grids_df = fixed_df.groupBy(*_TILE_COLUMNS[:3]).agg(
        *alias_columns(scale="greatest(max(abs(value)), 1e-300)")
    )
    tiles = stage_table(
        _deliver_messages(
            _build_initial_messages(fixed_df, grids_df, tile_side), tile_side, tolerance
        )
    )
    converged_dfs = []
    while True:
        status_df = tiles.groupBy("grid").agg(
            *alias_columns(is_open="bool_or(is_open)")
        )
        num_active, num_converged = status_df.agg(
            count_if("is_open"), count_if(~col("is_open"))
        ).first()
        if not num_active:
            break
        active_df = tiles
        if num_converged:
            converged_dfs.append(
                stage_table(
                    join_hot(tiles, status_df.where("is_open"), ["grid"], "left_anti")
                )
            )
            active_df = join_hot(
                tiles, status_df.where("is_open"), ["grid"], "left_semi"
            )
        previous_df = tiles
        tiles = stage_table(
            _deliver_messages(
                _next_messages(active_df, tile_side), tile_side, tolerance
            )
        )
        release_staged_tables(previous_df)

    all_tiles_df = reduce(DataFrame.unionByName, converged_dfs, tiles)
    cells_df = _map_tiles(
        all_tiles_df,
        tile_side,
        _Tile.free_cells,
        ["arrays"],
        "x long, y long, value double",
    )
    return cells_df.select("grid", "x", "y", *alias_columns(value="value * scale"))


def _build_initial_messages(
    fixed_df: DataFrame, grids_df: DataFrame, side: int
) -> DataFrame:
    """Initialise each tile from the fixed cells in its window. An off-grid sentinel ensures every tile exists."""
    tile_cells_df = join_hot(fixed_df, grids_df, _TILE_COLUMNS[:3]).withColumn(
        "value", expr("value / scale")
    )
    sentinels_df = grids_df
    for axis, size in _AXES:
        first = f"greatest({axis} - {_halo_width(side)}, 0)"
        last = f"least({axis} + {_halo_width(side)}, {size} - 1)"
        tile_cells_df = tile_cells_df.withColumn(
            f"tile_{axis}",
            expr(f"explode(sequence({first} div {side}, {last} div {side}))"),
        )
        sentinels_df = sentinels_df.withColumn(
            f"tile_{axis}", expr(f"explode(sequence(0L, ({size} - 1) div {side}))")
        )
    cells_df = tile_cells_df.select(*_TILE_COLUMNS, "x", "y", "value").union(
        sentinels_df.selectExpr(*_TILE_COLUMNS, "-1", "-1", "0d")
    )

    def initialise_tile(cells: list[tuple], tile_key: tuple) -> Iterator[tuple]:
        return _Tile.at(tile_key, side).begin(cells[1:])

    return solve_groups(
        cells_df,
        _TILE_COLUMNS,
        ["x", "y", "value"],
        initialise_tile,
        _MESSAGE_SCHEMA,
        struct(*_TILE_COLUMNS),
    )


def _next_messages(tiles: DataFrame, side: int) -> DataFrame:
    coarse_span = side * COARSE_SIDE
    element_cols = {
        f"element_{axis}": f"tile_{axis} div (({size} - 1) div {coarse_span} + 1)"
        for axis, size in _AXES
    }
    tiles = tiles.select("*", *alias_columns(**element_cols))
    totals = expr(
        f"array({', '.join(f'sum(sums[{index}])' for index in range(_NUM_PARTIAL_SUMS))})"
    ).alias("sums")
    schema = (
        "element_x long, element_y long, step double, turn double, lifts array<double>"
    )
    steps_df = solve_groups(
        tiles.groupBy("grid", *element_cols).agg(totals),
        ["grid"],
        [*element_cols, "sums"],
        _compute_cg_step,
        schema,
    )
    with_steps_df = join_hot(tiles, steps_df, ["grid", *element_cols])
    return _map_tiles(
        with_steps_df,
        side,
        _Tile.advance,
        ["arrays", "step", "turn", "lifts"],
        _MESSAGE_SCHEMA,
    )


def _deliver_messages(messages_df: DataFrame, side: int, tolerance: float) -> DataFrame:
    def receive_messages(messages: list[tuple], tile_key: tuple) -> list[tuple]:
        return [_Tile.at(tile_key, side).receive(messages, tolerance)]

    routed_df = messages_df.withColumns({"tile_x": col("to_x"), "tile_y": col("to_y")})
    schema = "arrays binary, sums array<double>, is_open boolean"
    return solve_groups(
        routed_df,
        _TILE_COLUMNS,
        ["columns", "x", "y", "data"],
        receive_messages,
        schema,
        struct(*_TILE_COLUMNS),
    )


def _map_tiles(
    tiles: DataFrame, side: int, method: Callable, arg_cols: list[str], schema: str
) -> DataFrame:
    def process_tile(block: tuple) -> Iterator[tuple]:
        [(tile_key, *args)] = block
        return ((*tile_key, *row) for row in method(_Tile.at(tile_key, side), *args))

    output_schema = StructType(
        [*tiles.select(*_TILE_COLUMNS).schema.toNullable(), *StructType.fromDDL(schema)]
    )
    return apply_per_block(
        tiles.select(struct(*_TILE_COLUMNS).alias("place"), *arg_cols),
        process_tile,
        output_schema,
        1,
    )


def _compute_cg_step(elements: list[tuple]) -> Iterator[tuple]:
    """Compute a grid's next conjugate gradient step and the coarse correction for the resulting residual."""
    x, y, sums = map(np.array, zip(*elements))
    rho, correction_curvature, cross_term, prev_curvature = sums[:, :4].sum(axis=0)
    beta = -cross_term / prev_curvature if prev_curvature > 0 else 0.0
    curvature = correction_curvature + beta * cross_term
    step = rho / curvature if curvature > 0 else 0.0
    load_vectors = sums[:, 4:8] - step * (sums[:, 8:12] + beta * sums[:, 12:16])
    stiffness = sums[:, 16:].reshape(-1, 4, 4) + 1e-9 * np.eye(4)
    corners = (x[:, None] + [0, 0, 1, 1]) * (y.max() + 2) + y[:, None] + [0, 1, 0, 1]

    def assemble(values: np.ndarray) -> np.ndarray:
        return np.bincount(corners.ravel(), values.ravel())

    # Diagonal (Jacobi) scaling balances corners near many fixed cells against corners near none.
    scale = assemble(np.einsum("eii->ei", stiffness)) ** -0.5
    coarse_coeffs = scale * _solve_local_cg(
        lambda vector: scale
        * assemble(np.einsum("eij,ej->ei", stiffness, (scale * vector)[corners])),
        scale * assemble(load_vectors),
    )
    return (
        (*element_key, step, beta, coeffs)
        for *element_key, coeffs in zip(
            x.tolist(), y.tolist(), coarse_coeffs[corners].tolist()
        )
    )


@dataclass(frozen=True)
class _Tile:
    """A grid tile whose arrays cover its own cells, the overlap and one ring of ghost cells. Pairs are (x, y)."""

    size: np.ndarray
    place: np.ndarray
    side: int

    @classmethod
    def at(cls, row: tuple, side: int) -> Self:
        return cls(np.array(row[1:3]), np.array(row[3:5]), side)

    def box(self, margin: int) -> np.ndarray:
        """Return the tile's [start, end) bounds expanded by ``margin``, clipped to one cell outside the grid."""
        start = self.place * self.side
        padding = min(margin, 1)
        return np.clip(
            [start - margin, start + self.side + margin], -padding, self.size + padding
        )

    def cut(self, bounds: np.ndarray) -> tuple[slice, ...]:
        """Convert bounds in grid coordinates to slices into the tile's arrays."""
        return tuple(map(slice, *(bounds - self.window[0])))

    @property
    def window(self) -> np.ndarray:
        return self.box(_halo_width(self.side))

    def begin(self, fixed_cells: list[tuple]) -> Iterator[tuple]:
        x, y = np.ix_(*map(np.arange, *self.window))
        on_grid = (
            (x >= 0) & (x < self.size[0]) & (y >= 0) & (y < self.size[1])
        ).astype(float)
        neighbour_counts, _, residual, *_ = state = np.zeros(
            (_NUM_STATE_ARRAYS, *on_grid.shape)
        )
        values = np.zeros_like(on_grid)
        is_free = on_grid > 0
        if fixed_cells:
            indices = tuple(
                (np.array([cell[:2] for cell in fixed_cells]) - self.window[0]).T
            )
            values[indices], is_free[indices] = [
                value for *_, value in fixed_cells
            ], False
        neighbour_counts[:], residual[:] = (
            _sum_neighbours(on_grid) * is_free,
            _sum_neighbours(values) * is_free,
        )
        return self._correct(state, np.zeros(4))

    def advance(
        self, data: bytes, step: float, beta: float, coarse_coeffs: list[float]
    ) -> Iterator[tuple]:
        neighbour_counts, solution, residual, direction, correction = state = (
            self._arrays(data)
        )
        direction[:] = correction + beta * direction
        solution += step * direction
        residual -= step * _apply_laplacian(neighbour_counts, direction)
        return self._correct(state, np.array(coarse_coeffs))

    def receive(self, messages: list[tuple], tolerance: float) -> tuple:
        neighbour_counts, solution, residual, direction, correction = state = (
            self._arrays(messages[0][-1])
        )
        for patch_width, x, y, data in messages[1:]:
            patch = np.frombuffer(data).reshape(patch_width, -1)
            correction[
                self.cut(np.array([(x, y), np.add((x, y), patch.shape)]))
            ] += patch
        interior = self.cut(self.box(0))
        correction_laplacian = _apply_laplacian(neighbour_counts, correction)
        direction_laplacian = _apply_laplacian(neighbour_counts, direction)
        pairs = (
            (residual, correction),
            (correction, correction_laplacian),
            (correction, direction_laplacian),
            (direction, direction_laplacian),
        )
        basis = self._hats(neighbour_counts)
        pairs += tuple(
            product((residual, correction_laplacian, direction_laplacian), basis)
        )
        sums = [
            (left[interior] * right[interior]).sum() for left, right in pairs
        ] + self._stiffness(basis).ravel().tolist()
        is_active = (
            np.abs(correction[interior])
            > tolerance * (np.abs(solution[interior]) + _EPSILON)
        ).any()
        return state.tobytes(), sums, bool(is_active)

    def free_cells(self, data: bytes) -> Iterator[tuple]:
        neighbour_counts, solution = (
            array[self.cut(self.box(0))] for array in self._arrays(data)[:2]
        )
        return zip(
            *(np.argwhere(neighbour_counts) + self.box(0)[0]).T.tolist(),
            solution[neighbour_counts > 0].tolist(),
        )

    def _arrays(self, data: bytes) -> np.ndarray:
        return (
            np.frombuffer(data)
            .reshape(_NUM_STATE_ARRAYS, *np.diff(self.window, axis=0)[0])
            .copy()
        )

    def _correct(self, state: np.ndarray, coarse_coeffs: np.ndarray) -> Iterator[tuple]:
        neighbour_counts, _, residual, _, correction = state
        patch = _solve_local_cg(
            lambda vector: _apply_laplacian(neighbour_counts, vector), residual
        )
        interior = self.cut(self.box(0))
        patch[interior] += np.tensordot(coarse_coeffs, self._hats(neighbour_counts), 1)[
            interior
        ]
        correction[:] = 0
        yield *self.place.tolist(), 0, 0, 0, state.tobytes()
        for offset in product((-1, 0, 1), repeat=2):
            target = _Tile(self.size, self.place + offset, self.side)
            if (target.place >= 0).all() and (
                target.place * self.side < self.size
            ).all():
                overlap = np.clip(target.window, *self.window)
                payload = patch[self.cut(overlap)]
                yield *target.place.tolist(), len(payload), *overlap[
                    0
                ].tolist(), payload.tobytes()

    def _hats(self, neighbour_counts: np.ndarray) -> np.ndarray:
        """Evaluate the four bilinear basis (hat) functions of the tile's coarse element on the free cells."""
        tiles_per_element = (self.size - 1) // (self.side * COARSE_SIDE) + 1
        origin = self.place // tiles_per_element * tiles_per_element * self.side
        length = np.clip(self.size - 1 - origin, 1, tiles_per_element * self.side)
        u, v = np.ix_(
            *(
                (np.arange(low, high) - start) / span
                for low, high, start, span in zip(*self.window, origin, length)
            )
        )
        return np.array(
            [weight_x * weight_y for weight_x in (1 - u, u) for weight_y in (1 - v, v)]
        ) * (neighbour_counts > 0)

    def _stiffness(self, basis: np.ndarray) -> np.ndarray:
        """Compute the tile's stiffness matrix from forward differences of the basis functions along x and y."""
        matrix = np.zeros((4, 4))
        for axis, unit_offset in enumerate(np.eye(2, dtype=int), 1):
            start, end = self.box(0)
            local_basis = basis[
                :,
                *self.cut(np.array([start, np.minimum(end + unit_offset, self.size)])),
            ]
            differences = np.diff(local_basis, axis=axis).reshape(4, -1)
            matrix += differences @ differences.T
        return matrix


def _halo_width(side: int) -> int:
    return max(side // 3, 1) + 1


def _sum_neighbours(values: np.ndarray) -> np.ndarray:
    sums = np.zeros_like(values)
    sums[1:-1, 1:-1] = (
        values[:-2, 1:-1] + values[2:, 1:-1] + values[1:-1, :-2] + values[1:-1, 2:]
    )
    return sums


def _apply_laplacian(neighbour_counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    return neighbour_counts * values - _sum_neighbours(values) * (neighbour_counts > 0)


def _solve_local_cg(
    matvec: Callable[[np.ndarray], np.ndarray], residual: np.ndarray
) -> np.ndarray:
    """Solve a single tile or coarse grid with unpreconditioned conjugate gradient."""
    solution = np.zeros_like(residual)
    direction = residual
    error = np.vdot(residual, residual)
    threshold = max(error * 1e-24, 1e-280)
    while error > threshold:
        matvec_result = matvec(direction)
        step = error / np.vdot(direction, matvec_result)
        solution = solution + step * direction
        residual = residual - step * matvec_result
        prev_error = error
        error = np.vdot(residual, residual)
        direction = residual + error / prev_error * direction
    return solution
