"""Brute-force reference implementations of the library's algorithms, written directly from their definitions."""

import math
from collections.abc import Hashable, Iterable
from functools import cache

import numpy as np


@cache
def triangles(points: tuple[tuple[float, float], ...]) -> list[tuple[int, int, int]]:
    """Return the Delaunay triangles of the sorted points; cocircular points are fan-triangulated from the smallest."""
    simplices = []
    for a in range(len(points) - 2):
        x, y = (np.array(points) - points[a]).T
        lifted_z = x * x + y * y
        b, c = (index + a + 1 for index in np.triu_indices(len(points) - a - 1, 1))
        orientation = x[b] * y[c] - y[b] * x[c]
        plane = np.column_stack(
            [
                lifted_z[b] * y[c] - lifted_z[c] * y[b],
                lifted_z[c] * x[b] - lifted_z[b] * x[c],
                -orientation,
            ]
        )
        incircle = (plane * np.sign(orientation)[:, None]) @ np.array([x, y, lifted_z])
        for n in np.flatnonzero((orientation != 0) & (incircle <= 0).all(1)):
            cocircular = np.flatnonzero(incircle[n] == 0)
            edge_side = (x[c[n]] - x[b[n]]) * (y[cocircular] - y[b[n]]) - (
                y[c[n]] - y[b[n]]
            ) * (x[cocircular] - x[b[n]])
            if cocircular.min() == a and (edge_side * orientation[n] >= 0).all():
                simplices.append((a, int(b[n]), int(c[n])))
    return simplices


def interpolate(
    points: Iterable[tuple[float, float, float]], positions: np.ndarray
) -> np.ndarray:
    """Linearly interpolate the x, y, z points at each position, returning NaN outside their convex hull."""
    points = np.array(sorted(points))
    values = np.full(len(positions), np.nan)
    homogeneous_positions = np.vstack([positions.T, np.ones(len(positions))])
    for vertices in map(list, triangles(tuple(map(tuple, points[:, :2])))):
        weights = (
            np.linalg.inv(np.vstack([points[vertices, :2].T, np.ones(3)]))
            @ homogeneous_positions
        )
        is_inside = (weights >= -1e-10).all(0)
        values[is_inside] = points[vertices, 2] @ weights[:, is_inside]
    return values


def rasterize(points: list[tuple[float, float, float]], side: int = 100) -> np.ndarray:
    """Return an ix, iy, x, y, z row for each cell within the convex hull, sorted by ix, then iy."""
    xs, ys, _ = zip(*points)
    ix, iy = np.indices((side, side)).reshape(2, -1)
    positions = np.column_stack(
        [
            np.linspace(min(xs), max(xs), side)[ix],
            np.linspace(min(ys), max(ys), side)[iy],
        ]
    )
    cells = np.column_stack([ix, iy, positions, interpolate(points, positions)])
    return cells[~np.isnan(cells[:, 4])]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    result = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in result if component & edge}
        result = result - overlapping | {edge.union(*overlapping)}
    return result


def greedy_set_cover(candidate_sets: dict[Hashable, set]) -> list[tuple]:
    """Return the pick number, chosen candidate, marginal gain and total covered for each greedy step."""
    picks, covered = [], set()
    while gains := [
        (-len(items - covered), candidate)
        for candidate, items in candidate_sets.items()
        if items - covered
    ]:
        negated_gain, candidate = min(gains)
        covered |= candidate_sets[candidate]
        picks.append((len(picks) + 1, candidate, -negated_gain, len(covered)))
    return picks


def solve_harmonic_grid(
    width: int, height: int, measured: dict[tuple[int, int], float]
) -> dict[tuple[int, int], float]:
    """Solve for all cell values using a dense linear system with one equation per cell."""
    cell_indices = {
        (x, y): n
        for n, (x, y) in enumerate(
            (x + 1, y + 1) for x in range(width) for y in range(height)
        )
    }
    matrix = np.eye(len(cell_indices))
    for cell, row in cell_indices.items():
        if cell not in measured:
            neighbours = [
                n for other, n in cell_indices.items() if math.dist(cell, other) == 1
            ]
            matrix[row, neighbours] = -1 / len(neighbours)
    return dict(
        zip(
            cell_indices,
            np.linalg.solve(
                matrix, [measured.get(cell, 0) for cell in cell_indices]
            ).tolist(),
        )
    )
