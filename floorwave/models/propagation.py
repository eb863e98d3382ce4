"""Log-distance path loss model of an access point (AP): signal = intercept + slope * log10(1 + distance).

A least-squares line can be computed from a few moments, so each fit can run as an aggregation, and the
points of a very large AP never have to be collected into a single task.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
)

from floorwave.algorithms.bounded import split_by_group_size
from floorwave.functions.geometry import EXTENT_AGGREGATES
from floorwave.functions.numbers import round_for_comparison
from floorwave.operators.points import aggregate_mean_signal
from floorwave.runtime import (
    HASH_COLUMN,
    join_hot,
    materialize,
    alias_columns,
    release_staged_tables,
    spread,
    repartition_by_hash,
    stage_table,
)
from floorwave.settings import ACCESS_POINT_KEY, Keys

MIN_POINTS = 8

# How far the search may extend beyond the bounding box of an AP's points.
SEARCH_MARGIN = 3
# Each iteration tries these multiples of the step size in SEARCH_DIRECTIONS directions around the best position.
SEARCH_RADII = (0.25, 1, 3)
SEARCH_DIRECTIONS = 8
INITIAL_STEP_SIZE = 2

# APs with at most this many points are located within a single task.
MAX_POINTS_PER_TASK = 50_000

# APs are batched into blocks of roughly this many points so that the candidate arrays fit in the CPU cache.
_BLOCK_POINTS = 4096
_FIT_COLUMNS = ("est_x", "est_y", "intercept", "slope", "rmse")


def fit_path_loss(samples: DataFrame) -> DataFrame:
    """Fit a path loss model for each AP, measuring distances from its strongest point."""
    points = materialize(aggregate_mean_signal(samples, ACCESS_POINT_KEY))
    fit_exprs = {
        name: f"round({formula}, 6)"
        for name, formula in _linear_fit_aggregates(
            "regr_slope(mean_signal, reach)"
        ).items()
    }
    return (
        join_hot(points, _select_fittable_aps(points), ACCESS_POINT_KEY)
        .withColumn("reach", expr(_log_distance_sql("peak_x", "peak_y")))
        .groupBy(*ACCESS_POINT_KEY, "point_count", "peak_x", "peak_y")
        .agg(*alias_columns(**fit_exprs))
    )


def locate_access_points(
    points: DataFrame, iterations: int = 7, task_points: int = MAX_POINTS_PER_TASK
) -> DataFrame:
    """Estimate each AP's position (``est_x``, ``est_y``) as the best fit to its mean signals with slope <= 0.

    Runs a pattern search starting from the strongest point and the signal-weighted centroid. Each iteration
    fits all points against every candidate position. The step size becomes the length of the best move, or
    shrinks sharply if no move improves the fit, so the search adapts to floors of any size. APs with at most
    ``task_points`` points are collected once for all iterations; larger APs need one aggregation per iteration.
    """
    regular, oversized = split_by_group_size(
        points.dropna(subset=list(ACCESS_POINT_KEY)), ACCESS_POINT_KEY, task_points
    )
    ap_locations = _search_within_tasks(regular, iterations)
    return (
        ap_locations
        if oversized is None
        else ap_locations.unionByName(_search_across_tasks(oversized, iterations))
    )


def with_residuals(points: DataFrame, ap_locations: DataFrame) -> DataFrame:
    """Return the points of located APs with their ``residual`` (observed minus predicted signal)."""
    residual = expr(
        f"mean_signal - intercept - slope * {_log_distance_sql('est_x', 'est_y')}"
    )
    return join_hot(points, ap_locations, ACCESS_POINT_KEY).select(
        *points.columns, "est_x", "est_y", residual.alias("residual")
    )


def _search_within_tasks(points: DataFrame, iterations: int) -> DataFrame:
    @arrow_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def search_udf(ap_points: pa.Array, peak_x: pa.Array, peak_y: pa.Array) -> pa.Array:
        peaks = np.stack([peak_x.to_numpy(), peak_y.to_numpy()])
        split_indices = (
            np.flatnonzero(
                np.diff(
                    np.cumsum(ap_points.value_lengths().to_numpy()) // _BLOCK_POINTS
                )
            )
            + 1
        )
        blocks = pairwise([0, *split_indices.tolist(), len(ap_points)])
        with np.errstate(all="ignore"):
            fits = np.hstack(
                [
                    _search_block(ap_points[start:end], peaks[:, start:end], iterations)
                    for start, end in blocks
                ]
            )
        return pa.StructArray.from_arrays(list(fits), _FIT_COLUMNS)

    collect_points_sql = (
        "sort_array(collect_list(struct(double(x), double(y), double(mean_signal))))"
    )
    aps = _select_fittable_aps(
        repartition_by_hash(points, ACCESS_POINT_KEY),
        [HASH_COLUMN, *ACCESS_POINT_KEY],
        own=collect_points_sql,
    )
    return aps.select(
        *ACCESS_POINT_KEY,
        "point_count",
        inline(array(search_udf("own", "peak_x", "peak_y"))),
    )


def _search_block(
    ap_points: pa.Array, peaks: np.ndarray, iterations: int
) -> np.ndarray:
    """Return the best fit for each AP's list of points. The last axis of every array indexes either APs or points."""
    sizes = ap_points.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes

    def ap_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets, axis=-1) / sizes

    def repeat_per_point(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, sizes, axis=-1)

    x, y, signal = (field.to_numpy() for field in ap_points.flatten().flatten())
    coords = np.stack([x, y])
    deviation = signal - repeat_per_point(ap_mean(signal))
    lower_bound = np.minimum.reduceat(coords, offsets, axis=1) - SEARCH_MARGIN
    upper_bound = np.maximum.reduceat(coords, offsets, axis=1) + SEARCH_MARGIN
    weight = (signal - repeat_per_point(np.minimum.reduceat(signal, offsets))) ** 4
    starts, step = [peaks, ap_mean(weight * coords) / ap_mean(weight)], np.full(
        len(sizes), INITIAL_STEP_SIZE
    )
    for iteration in range(iterations):
        moves = np.array(_get_search_moves(iteration))[:, :, None] * step
        candidates = np.concatenate([start + moves[:, :2] for start in starts])
        est_x, est_y = np.fmin(
            np.maximum(candidates, lower_bound), upper_bound
        ).swapaxes(0, 1)
        next_steps = np.tile(moves[:, 2], (len(starts), 1))
        log_dist = np.log10(
            1 + np.abs(repeat_per_point(est_x + 1j * est_y) - (x + 1j * y))
        )
        # Shift by the first point's log distance to avoid catastrophic cancellation when distances are nearly equal.
        shift = log_dist[:, offsets]
        log_dist -= repeat_per_point(shift)
        shifted_mean = ap_mean(log_dist)
        variance = ap_mean(log_dist * log_dist) - shifted_mean * shifted_mean
        slope = np.fmin(ap_mean(log_dist * deviation) / variance, 0)
        rmse = np.sqrt(
            np.maximum(ap_mean(deviation * deviation) - slope * slope * variance, 0)
        )
        best_index = np.lexsort(
            [est_y, est_x, next_steps, np.rint(rmse * 1e9)], axis=0
        )[0], np.arange(len(sizes))
        fit = np.stack(
            [
                est_x,
                est_y,
                ap_mean(signal) - slope * (shift + shifted_mean),
                slope,
                rmse,
            ]
        )[:, *best_index]
        starts, step = [fit[:2]], next_steps[best_index]
    return fit


def _search_across_tasks(points: DataFrame, iterations: int) -> DataFrame:
    aps = stage_table(
        _select_fittable_aps(points).withColumn("layer", monotonically_increasing_id())
    )
    keyed_points = join_hot(points, aps, ACCESS_POINT_KEY).selectExpr(
        "layer", "x", "y", "mean_signal", "least_signal"
    )
    ap_points = stage_table(spread(keyed_points, "layer", "x", "y"))
    weight = "pow(mean_signal - least_signal, 4)"
    centroid_exprs = {
        f"mid_{axis}": f"try_divide(sum({weight} * {axis}), sum({weight}))"
        for axis in "xy"
    }
    centroids = ap_points.groupBy("layer").agg(*alias_columns(**centroid_exprs))
    starts = "stack(2, peak_x, peak_y, mid_x, mid_y) AS (est_x, est_y)"
    best = aps.join(centroids, "layer").selectExpr(
        "layer", *EXTENT_AGGREGATES, starts, f"{INITIAL_STEP_SIZE}d AS step"
    )
    for iteration in range(iterations):
        candidates = best.select(
            "layer", *EXTENT_AGGREGATES, inline(_candidate_positions(iteration))
        )
        fits = (
            join_hot(ap_points, candidates, ["layer"])
            .withColumn("reach", expr(_log_distance_sql("est_x", "est_y")))
            .groupBy(*candidates.columns)
            .agg(
                *alias_columns(
                    **_linear_fit_aggregates("least(regr_slope(mean_signal, reach), 0)")
                )
            )
        )
        best_fit_sql = (
            "min(struct(rint(rmse * 1e9), step, est_x, est_y, intercept, slope, rmse))"
        )
        best_fits = fits.groupBy("layer", *EXTENT_AGGREGATES).agg(
            *alias_columns(fit=best_fit_sql)
        )
        fields = (
            f"fit.{name}" for name in fits.columns if name not in best_fits.columns
        )
        previous = best
        best = stage_table(best_fits.select("layer", *EXTENT_AGGREGATES, *fields))
        release_staged_tables(previous)
    release_staged_tables(ap_points)
    return aps.join(best.select("layer", *_FIT_COLUMNS), "layer").select(
        *ACCESS_POINT_KEY, "point_count", *_FIT_COLUMNS
    )


def _select_fittable_aps(
    points: DataFrame, key: Keys = ACCESS_POINT_KEY, **extra_aggs: str
) -> DataFrame:
    """Return APs with enough points and a non-constant signal, with their peak, extent and any extra aggregates."""
    rounded_signal = round_for_comparison("mean_signal")
    peak = F.min(struct(-rounded_signal, "x", "y"))
    aps = points.groupBy(*key).agg(
        *alias_columns(
            point_count="count(*)",
            peak_x=peak["x"],
            peak_y=peak["y"],
            varies=F.min(rounded_signal) < F.max(rounded_signal),
        ),
        *alias_columns(
            least_signal="min(mean_signal)", **EXTENT_AGGREGATES, **extra_aggs
        ),
    )
    return aps.where(f"varies AND point_count >= {MIN_POINTS}").drop("varies")


def _get_search_moves(iteration: int) -> list[tuple[float, float, float]]:
    """Return (dx, dy, next step) moves in step-size units, including a zero move; odd iterations rotate the directions."""
    angles = [
        2 * math.pi * (direction + iteration / 2) / SEARCH_DIRECTIONS
        for direction in range(SEARCH_DIRECTIONS)
    ]
    moves = [
        (radius * math.cos(angle), radius * math.sin(angle), radius)
        for radius in SEARCH_RADII
        for angle in angles
    ]
    return [
        (round(dx, 6), round(dy, 6), step_scale)
        for dx, dy, step_scale in [(0, 0, 0.1), *moves]
    ]


def _candidate_positions(iteration: int) -> Column:
    """Build an array of the current position and its surrounding candidates, each with its next step size."""

    def clamped_coord_sql(axis: str, offset: float) -> str:
        lower_bound = f"{axis}_min - {SEARCH_MARGIN}"
        upper_bound = f"{axis}_max + {SEARCH_MARGIN}"
        return f"least(greatest(est_{axis} + {offset:.6f}d * step, {lower_bound}), {upper_bound}) AS est_{axis}"

    candidates = (
        f"({clamped_coord_sql('x', dx)}, {clamped_coord_sql('y', dy)}, step * {step_scale}d AS step)"
        for dx, dy, step_scale in _get_search_moves(iteration)
    )
    return expr(f"array({', '.join(candidates)})")


def _log_distance_sql(x: str, y: str) -> str:
    return f"log10(1 + hypot(x - {x}, y - {y}))"


def _linear_fit_aggregates(slope: str) -> dict[str, str]:
    """Return the SQL aggregates of a linear fit. ``slope`` must evaluate to the least-squares slope or zero."""
    return {
        "intercept": f"avg(mean_signal) - {slope} * avg(reach)",
        "slope": slope,
        "rmse": f"sqrt(greatest(var_pop(mean_signal) - {slope} * {slope} * var_pop(reach), 0))",
    }
