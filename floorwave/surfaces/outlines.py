"""Trace the weak and blind regions of a surface as polygons."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, struct, when

from floorwave.algorithms.bounded import solve_groups
from floorwave.functions.coverage import BLIND_SPOT, WEAK_COVERAGE
from floorwave.functions.geometry import EXTENT_AGGREGATES
from floorwave.runtime import alias_columns
from floorwave.settings import DEFAULT_THRESHOLDS, NETWORK_KEY, Thresholds
from floorwave.surfaces.layers import build_combined_layers
from floorwave.surfaces.measures import is_below
from floorwave.surfaces.raster import RASTER_SIDE, rasterize

_WORD_BITS = 63
_POLYGON_SCHEMA = (
    "polygon_no int, cell_count long, area double, hole_count int, wkt string"
)

Ring = list[tuple[int, int]]


def trace_weak_area_outlines(
    samples: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    side: int = RASTER_SIDE,
) -> DataFrame:
    """Return one polygon per connected region of a network's best-signal surface below the weak or blind threshold.

    Weak regions contain the blind ones, so draw blind regions on top. ``wkt`` is in floor coordinates, with the
    outer ring counter-clockwise and holes clockwise. Boundaries run halfway between cells and are clipped to the
    surveyed extent. Polygons are numbered in descending order of size.
    """
    cells = rasterize(
        build_combined_layers(samples, "max").mesh(),
        [*NETWORK_KEY, *EXTENT_AGGREGATES],
        side,
    )
    cell_bit = expr(f"shiftleft(1L, iy % {_WORD_BITS})")
    thresholds_by_type = {WEAK_COVERAGE: thresholds.weak, BLIND_SPOT: thresholds.blind}
    # Pack cells into bitmasks before the shuffle. A raster has a fixed size, so one task can trace all of it.
    words = cells.groupBy(
        *NETWORK_KEY,
        *EXTENT_AGGREGATES,
        "ix",
        *alias_columns(word=f"iy div {_WORD_BITS}"),
    ).agg(
        *(
            bit_or(when(is_below(threshold), cell_bit)).alias(area_type)
            for area_type, threshold in thresholds_by_type.items()
        )
    )
    masks = words.unpivot(
        [*NETWORK_KEY, *EXTENT_AGGREGATES, "ix", "word"],
        list(thresholds_by_type),
        "area_type",
        "bits",
    ).where("bits != 0")
    group_key = [*NETWORK_KEY, *EXTENT_AGGREGATES, "area_type"]
    value_columns = ["ix", "word", "bits"]
    return solve_groups(
        masks,
        group_key,
        value_columns,
        _build_polygons,
        _POLYGON_SCHEMA,
        struct(*EXTENT_AGGREGATES),
        lit(side),
    ).drop(*EXTENT_AGGREGATES)


def _build_polygons(words: list[tuple], extent: tuple, side: int) -> Iterator[tuple]:
    column_index, word_index, bits = np.array(words).T
    packed = np.zeros((side, side // _WORD_BITS + 1), np.int64)
    packed[column_index, word_index] = bits
    mask = (
        (packed[:, :, None] >> np.arange(_WORD_BITS) & 1)
        .reshape(side, -1)[:, :side]
        .astype(bool)
    )
    edge_fractions = np.clip((np.arange(side + 1) - 0.5) / (side - 1), 0, 1)
    xs, ys = (
        (low + edge_fractions * (high - low)).tolist()
        for low, high in (extent[:2], extent[2:])
    )

    rings = sorted(_trace_rings(mask), key=_signed_area)
    polygons = [[ring] for ring in rings if _signed_area(ring) > 0]
    for hole in rings[: len(rings) - len(polygons)]:
        next(polygon for polygon in polygons if _encloses(polygon[0], hole)).append(
            hole
        )
    polygons.sort(key=lambda polygon: (-sum(map(_signed_area, polygon)), polygon[0][0]))
    for polygon_no, polygon in enumerate(polygons, 1):
        floor_rings = [[(xs[i], ys[j]) for i, j in ring] for ring in polygon]
        rings_wkt = ", ".join(
            "(" + ", ".join(f"{x:.12g} {y:.12g}" for x, y in ring) + ")"
            for ring in floor_rings
        )
        yield polygon_no, int(sum(map(_signed_area, polygon))), sum(
            map(_signed_area, floor_rings)
        ), len(polygon) - 1, f"POLYGON ({rings_wkt})"


def _trace_rings(mask: np.ndarray) -> Iterator[Ring]:
    """Yield closed rings of cell corners that have the set cells on their left and never touch themselves."""
    padded = np.pad(mask, 1)
    out_edges = defaultdict(list)
    for direction, corner in (
        ((1, 0), (0, 0)),
        ((0, 1), (1, 0)),
        ((-1, 0), (1, 1)),
        ((0, -1), (0, 1)),
    ):
        right_neighbours = np.roll(padded, (-direction[1], direction[0]), (0, 1))[
            1:-1, 1:-1
        ]
        for i, j in (np.argwhere(mask & ~right_neighbours) + corner).tolist():
            out_edges[i, j].append(direction)
    for start in sorted(out_edges):
        # Track the corners where the ring turns, in order; a dict gives constant-time lookups.
        corner, direction, vertices = start, (0, 0), {}
        while out_edges[corner] or len(vertices) > 1:
            if corner in vertices:
                ring = [
                    vertices.popitem()[0]
                    for _ in range(len(vertices) - vertices[corner])
                ]
                yield [*reversed(ring), corner]
                continue
            # Prefer turning left so that cells touching only at a corner stay separate (4-connectivity).
            left_turn = -direction[1], direction[0]
            next_direction = (
                left_turn if left_turn in out_edges[corner] else out_edges[corner][0]
            )
            out_edges[corner].remove(next_direction)
            if next_direction != direction or not vertices:
                vertices[corner] = len(vertices)
            corner, direction = (
                corner[0] + next_direction[0],
                corner[1] + next_direction[1],
            ), next_direction


def _signed_area(ring: list[tuple]) -> float:
    return sum((x0 - x1) * (y0 + y1) for (x0, y0), (x1, y1) in pairwise(ring)) / 2


def _encloses(outer: Ring, hole: Ring) -> bool:
    """Check by ray casting whether the set cell to the left of the hole's minimum corner is inside the outer ring."""
    i, j = min(hole)
    return (
        sum(
            x0 >= i and min(y0, y1) <= j < max(y0, y1)
            for (x0, y0), (_, y1) in pairwise(outer)
        )
        % 2
        == 1
    )
