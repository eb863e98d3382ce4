"""Tests for triangulation, rasterization, outline tracing and gap filling on synthetic layers."""

import math
import random
import re

import numpy as np
import pytest

from floorwave.algorithms import laplace
from floorwave.algorithms.bounded import solve_groups
from floorwave.surfaces.gaps import fill_grid_gaps
from floorwave.surfaces.layers import Layers
from floorwave.surfaces.measures import compute_coverage_area
from floorwave.surfaces.outlines import trace_weak_area_outlines
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_df,
    group_by_prefix,
    collect_sorted,
    make_samples_df,
)


def shapes() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    positions = {
        "full grid": {(x, y) for x in range(1, 11) for y in range(1, 5)},
        "grid with holes": {
            (x, y) for x in range(12) for y in range(12) if rng.random() < 0.7
        },
        "scattered": {
            (rng.randint(-40, 40) / 4, rng.randint(-8, 30) / 8) for _ in range(120)
        },
        "one circle": {
            (x, y) for x in range(-5, 6) for y in range(-5, 6) if x * x + y * y == 25
        },
        "cluster and strays": {(x / 4, y / 4) for x in range(8) for y in range(8)}
        | {(300, 2), (-90, -200)},
        "line and one point": {(x, 1) for x in range(50)} | {(20, 2)},
        "diamond": {(0, 1), (1, 0), (2, 1), (1, 2)},
        "sliver": {(0, 0), (50, 50.25), (99, 99)},
    }
    return {
        name: sorted((float(x), float(y), rng.uniform(0, 100)) for x, y in sorted(xy))
        for name, xy in positions.items()
    }


def make_layers(spark, layers: dict[str, list[tuple]]) -> Layers:
    rows = [
        (name, *map(float, point))
        for name, points in layers.items()
        for point in points
    ]
    return Layers.of(
        spark.createDataFrame(rows, "name string, x double, y double, z double"),
        ["name"],
    )


def test_tiled_mesh_matches_untiled_for_large_layers(spark):
    rng = random.Random(8)
    grid = [(x, y, x) for x in range(70) for y in range(50) if rng.random() < 0.9]
    blob = [(rng.gauss(0, 1), rng.gauss(0, 3), 0) for _ in range(3000)]
    corridor = [(x, y, y) for x in range(1500) for y in range(2) if rng.random() < 0.95]
    layers = make_layers(spark, {"grid": grid, "blob": blob, "corridor": corridor})
    assert sorted(layers.mesh(tile_points=150).collect()) == sorted(
        layers.mesh(tile_points=10_000).collect()
    )


def test_tiled_mesh_matches_untiled_for_many_small_layers(spark):
    rng = random.Random(15)
    grid_specs = [
        (rng.randint(2, 14), rng.randint(2, 14), rng.uniform(0.3, 1.2))
        for _ in range(150)
    ]
    grids = {
        str(index): [
            (x, y, 0) for x, y in np.ndindex(width, height) if rng.random() < density
        ]
        for index, (width, height, density) in enumerate(grid_specs)
    }
    layers = make_layers(spark, grids)
    assert sorted(layers.mesh(tile_points=10).collect()) == sorted(
        layers.mesh().collect()
    )


def test_udf_group_size_is_bounded_by_tile_size_for_thin_or_hollow_floors(
    spark, monkeypatch
):
    max_group_sizes = []

    def spy_apply_per_group(df, group_cols, *args):
        max_group_sizes.append(
            df.groupBy(*group_cols).count().agg({"count": "max"}).first()[0] or 0
        )
        return solve_groups(df, group_cols, *args)

    angles = [step * math.tau / 1500 for step in range(1500)]
    floors = {
        "slanted corridor": {
            (n + offset, n) for n in range(1500) for offset in range(2)
        },
        "L shape": {
            point
            for n in range(750)
            for offset in range(2)
            for point in [(n, offset), (offset, n)]
        },
        "ring": {
            (radius * math.cos(angle), radius * math.sin(angle))
            for angle in angles
            for radius in (200, 201)
        },
        "line and one point": {(n, 2 * n) for n in range(3000)} | {(700, 9)},
    }
    layers = make_layers(
        spark, {name: [(x, y, x) for x, y in points] for name, points in floors.items()}
    )
    untiled_mesh = sorted(layers.mesh().collect())
    for module in "mesh", "pieces":
        monkeypatch.setattr(
            f"floorwave.surfaces.{module}.solve_groups", spy_apply_per_group
        )
    assert sorted(layers.mesh(tile_points=400).collect()) == untiled_mesh
    assert max(max_group_sizes) <= 400


def test_cells_within_convex_hull_are_unique_and_linearly_interpolated(spark):
    cells = group_by_prefix(collect_sorted(make_layers(spark, shapes()).cells()), 1)
    for name, points in shapes().items():
        np.testing.assert_allclose(
            cells[name,], brute_force.rasterize(points), atol=1e-8, err_msg=name
        )


def test_interpolation_reproduces_plane_far_from_origin(spark):
    points = [
        (5e6 + x / 10, -4e6 + y / 10, 2.5 * x - 1.25 * y + 40)
        for x in range(7)
        for y in range(4)
    ]
    _, ix, iy, _, _, z = map(
        np.array, zip(*collect_sorted(make_layers(spark, {"plane": points}).cells()))
    )
    assert len(z) == 10_000
    np.testing.assert_allclose(
        z, 2.5 * ix * 6 / 99 - 1.25 * iy * 3 / 99 + 40, atol=1e-6
    )


def test_too_few_or_collinear_points_fall_back_to_raw_points(spark):
    degenerate = {
        "one": [(1, 1, 5)],
        "two": [(1, 1, 5), (2, 7, 6)],
        "upright": [(3, y, y) for y in range(5)],
        "level": [(x, -2, x) for x in range(5)],
        "falling": [(x, 9 - 3 * x, x) for x in (0, 1, 4)],
        "decimal": [(0.1, 0.2, 1), (0.2, 0.4, 2), (0.3, 0.6, 3)],
    }
    layers = make_layers(
        spark,
        degenerate | {"cross": [(0, 0, 1), (2, 2, 1), (0, 2, 1), (2, 0, 1), (1, 1, 1)]},
    )
    assert_rows_equal(
        layers.bare_points(),
        [
            (name, *point, len(degenerate[name]))
            for name in degenerate
            for point in degenerate[name]
        ],
    )
    assert_rows_equal(layers.cells().groupBy("name").count(), [("cross", 10_000)])


def parse_wkt_rings(wkt: str) -> list[np.ndarray]:
    return [
        np.array([pair.split() for pair in ring.split(",")], float)
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def winding_number(ring: np.ndarray, positions: np.ndarray) -> np.ndarray:
    (x0, y0), (_, y1), (x, y) = (
        ring[:-1].T[:, :, None],
        ring[1:].T[:, :, None],
        positions.T,
    )
    return ((x0 > x) * ((y0 <= y).astype(int) - (y1 <= y))).sum(0)


def test_outlines_enclose_exactly_the_cells_below_each_threshold(spark):
    rng = random.Random(9)
    side = 24
    fields = {
        "noise": lambda x, y: rng.choice([30, 30, 50, 70]),
        "nested rings": lambda x, y: (
            30 if max(abs(x - 11), abs(y - 12)) % 4 < 2 else 80
        ),
        "chessboard": lambda x, y: 50 + 20 * ((x + y) % 2),
        "all covered": lambda x, y: 60,
    }
    rows = [
        {"ssid": n, "x": x, "y": y, "signal_avg": f(x, y)}
        for n, f in fields.items()
        for x, y in np.ndindex(side, side)
    ]
    polygons = group_by_prefix(
        collect_sorted(
            trace_weak_area_outlines(make_samples_df(spark, rows), side=side).drop(
                "site_id"
            )
        ),
        2,
    )

    centres = np.clip(np.array(list(np.ndindex(side, side))), 0.25, side - 1.25)
    for name in fields:
        signals = np.array([row["signal_avg"] for row in rows if row["ssid"] == name])
        for area_type, threshold in ("Weak Coverage", 60), ("Blind Spot", 40):
            weak_cells = {
                divmod(cell, side) for cell in np.flatnonzero(signals < threshold)
            }
            edges = [
                ((x, y), other)
                for x, y in weak_cells
                for other in [(x, y), (x + 1, y), (x, y + 1)]
                if other in weak_cells
            ]
            regions = set()
            for _, cell_count, area, hole_count, wkt in polygons[name, area_type]:
                rings = parse_wkt_rings(wkt)
                inside = sum(winding_number(ring, centres) for ring in rings)
                assert set(inside) <= {0, 1} and (inside.sum(), len(rings) - 1) == (
                    cell_count,
                    hole_count,
                )
                assert all(
                    len(np.unique(ring, axis=0)) == len(ring) - 1 for ring in rings
                )
                assert cell_count / 4 - 1e-9 <= area <= cell_count + 1e-9
                regions.add(
                    frozenset(divmod(cell, side) for cell in np.flatnonzero(inside))
                )
            assert regions == brute_force.components(edges)


def test_constant_signal_at_threshold_counts_as_covered(spark):
    rows = [
        {"x": x / 10, "y": y / 10, "signal_avg": 60} for x in range(4) for y in range(7)
    ]
    assert_rows_equal(
        compute_coverage_area(make_samples_df(spark, rows)),
        [(1, "net", 10_000, 0, 0, 1, 60)],
    )


@pytest.mark.parametrize("tile_side", [256, 5])
def test_filled_cells_equal_mean_of_neighbours(spark, tile_side):
    grids = {
        1: (9, 4, {(1, 1): 10, (5, 2): 90, (6, 4): -20, (9, 3): 45}),
        2: (3, 1, {(2, 1): 70}),
        3: (1, 1, {(1, 1): 5}),
        4: (7, 2, {(4, 1): 0}),
    }
    runs = [
        {"site_id": site, "grid_width": width, "grid_height": 0}
        for site, (width, _, _) in grids.items()
    ]
    runs += [
        {"site_id": site, "grid_width": 1, "grid_height": height}
        for site, (_, height, _) in grids.items()
    ]
    rows = [
        {"site_id": s, "x": x, "y": y, "signal_avg": z}
        for s, grid in grids.items()
        for (x, y), z in grid[2].items()
    ]
    off_grid = [
        {"x": 1.5},
        {"x": 10},
        {"x": 1e300},
        {"site_id": 5, "x": 0},
        {"site_id": 6},
        {"signal_avg": 3},
    ]
    all_runs = make_df(spark, "survey_runs", [*runs, {"site_id": 5}])
    expected = [
        (site, *cell, z, cell in grid[2])
        for site, grid in grids.items()
        for cell, z in brute_force.solve_harmonic_grid(*grid).items()
    ]
    assert_rows_equal(
        fill_grid_gaps(
            make_samples_df(spark, rows + off_grid), all_runs, tile_side, 1e-11
        ),
        expected,
        1e-7,
    )


def test_outlier_does_not_reduce_gap_fill_accuracy_in_rest_of_corridor(spark):
    measured = {(1, 1): 1e6, (2, 1): 80, (30, 1): 10}
    samples = make_samples_df(
        spark, [{"x": x, "signal_avg": z} for (x, _), z in measured.items()]
    )
    cells = fill_grid_gaps(
        samples,
        make_df(spark, "survey_runs", [{"grid_width": 40, "grid_height": 1}]),
        tile_side=9,
    )
    filled = {(x, y): z for x, y, z in collect_sorted(cells, "x", "y", "z")}
    assert filled == pytest.approx(
        brute_force.solve_harmonic_grid(40, 1, measured), rel=1e-4
    )


def test_gap_fill_iteration_count_does_not_grow_with_sparse_grid_size(
    spark, monkeypatch
):
    iterations = []
    original_next_messages = laplace._next_messages
    monkeypatch.setattr(
        laplace,
        "_next_messages",
        lambda *args: iterations.append(side) or original_next_messages(*args),
    )
    for side in 64, 65, 150:
        # The exact solution is linear between the two measured columns and constant outside them.
        rows = [
            {"x": x, "y": y + 1, "signal_avg": x}
            for x in (10, side - 5)
            for y in range(side)
        ]
        runs = make_df(
            spark, "survey_runs", [{"grid_width": side, "grid_height": side}]
        )
        cells = fill_grid_gaps(
            make_samples_df(spark, rows), runs, tile_side=16
        ).toArrow()
        assert len(cells) == side**2
        np.testing.assert_allclose(
            cells["z"], np.clip(cells["x"], 10, side - 5), rtol=1e-4
        )
    assert max(map(iterations.count, (65, 150))) <= iterations.count(64) + 6 < 30
