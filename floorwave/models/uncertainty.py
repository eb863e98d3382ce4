"""Signal uncertainty across a network's floor, and recommendations for where to survey next.

An exponential variogram is fitted per network from the signal differences between nearby points. Simple
kriging around the network mean then gives each grid cell an estimate and a standard error. Far from any
point, these fall back to the network's mean and total standard deviation.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pandas_udf,
    struct,
)

from floorwave.algorithms.neighbours import join_nearby
from floorwave.algorithms.ordering import OrderedGroups, top_n_per_group
from floorwave.functions.geometry import EXTENT_AGGREGATES, distance
from floorwave.functions.numbers import round_for_comparison
from floorwave.models.outliers import with_clipped_signal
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

CORRELATION_LENGTHS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)

# Lower bound on the variance between readings at the same position, in percent squared.
MIN_NUGGET = 1.0
# A fitted variance above this indicates corrupt readings.
MAX_VARIANCE = 1e9
# Variogram of a typical office floor, used as a fallback when no network has enough points.
DEFAULT_VARIOGRAM = {"nugget": 10.0, "sill": 150.0, "length": 4.0}


@dataclass(frozen=True)
class KrigingConfig:
    """Settings for grid construction and kriging.

    Each cell is estimated from its ``nearest_points`` within the radius ``reach``. A network needs at least
    ``min_pairs`` point pairs within that radius to get its own variogram. The grid covers cells within
    ``margin`` of a network's points and the gaps between them. Gaps wider than ``widest_hole`` are treated
    as separating parts of a floor and are not filled.
    """

    reach: float = 3
    nearest_points: int = 10
    min_pairs: int = 10
    margin: int = 2
    widest_hole: int = 100


def fit_variograms(
    points: DataFrame, kriging: KrigingConfig = KrigingConfig()
) -> DataFrame:
    """Compute each network's mean ``level`` and fit ``nugget + sill * (1 - exp(-distance / length))``.

    The model is fitted to the semivariance (half the squared difference) of point pairs. ``variogram`` is
    ``own`` for a network's own fit, or ``pooled`` if it falls back to the median of the other networks' fits.
    """
    pairs = (
        join_nearby(
            points,
            points.withColumnRenamed("best_signal", "near"),
            NETWORK_KEY,
            kriging.reach,
        )
        .where("(x, y) < (near_x, near_y)")
        .select(
            *NETWORK_KEY,
            *alias_columns(
                lag=distance("x", "y", "near_x", "near_y"),
                half="pow(best_signal - near, 2) / 2",
            ),
        )
        .withColumn("length", explode(lit(list(CORRELATION_LENGTHS))))
        .withColumn("rise", expr("1 - exp(-lag / length)"))
    )
    moments = pairs.groupBy(*NETWORK_KEY, "length").agg(
        *alias_columns(
            pairs="count(*)",
            nugget=f"greatest(least(regr_intercept(half, rise), avg(half)), {MIN_NUGGET})",
            h="avg(half)",
            r="avg(rise)",
            hr="avg(half * rise)",
            rr="avg(rise * rise)",
        )
    )
    loss_sql = (
        "nugget * (nugget - 2 * h) + sill * (sill * rr + 2 * nugget * r - 2 * hr)"
    )
    network_fits = materialize(
        moments.where(col("pairs") >= kriging.min_pairs)
        .withColumn("sill", expr("greatest(try_divide(hr - nugget * r, rr), 0)"))
        .groupBy(*NETWORK_KEY)
        .agg(
            *alias_columns(
                fit=f"min_by(struct(nugget, sill, length), struct(round({loss_sql}, 6), length))"
            )
        )
        .select(*NETWORK_KEY, "fit.*", lit("own").alias("variogram"))
        .where(col("nugget") + col("sill") < MAX_VARIANCE)
    )
    medians = {
        name: f"coalesce(percentile_approx({name}, 0.5), {default})"
        for name, default in DEFAULT_VARIOGRAM.items()
    }
    pooled_fit = network_fits.agg(*alias_columns(**medians)).first().asDict() | {
        "variogram": "pooled"
    }
    network_means = points.groupBy(*NETWORK_KEY).agg(
        *alias_columns(level="avg(best_signal)")
    )
    return network_means.join(network_fits, list(NETWORK_KEY), "left").fillna(
        pooled_fit
    )


def krige(
    points: DataFrame,
    cells: DataFrame,
    variograms: DataFrame,
    kriging: KrigingConfig = KrigingConfig(),
) -> DataFrame:
    """Return each cell's ``predicted`` best signal, the ``uncertainty`` of a reading there, and the variogram type."""
    nearby_points = join_nearby(
        cells.select(*POINT_KEY), points, NETWORK_KEY, kriging.reach
    )
    distance_order = [distance("x", "y", "near_x", "near_y"), "near_x", "near_y"]
    nearest = top_n_per_group(
        nearby_points, POINT_KEY, distance_order, kriging.nearest_points
    ).groupBy(*POINT_KEY)
    neighbour_arrays = nearest.agg(
        *alias_columns(
            near="flatten(sort_array(collect_list(array(near_x - x, near_y - y, best_signal))))"
        )
    )
    kriging_udf = pandas_udf(_solve_kriging, "predicted double, uncertainty double")
    estimate = kriging_udf(
        coalesce("near", array().cast("array<double>")),
        "level",
        "nugget",
        "sill",
        "length",
    )
    return (
        join_hot(
            cells.select(*POINT_KEY).join(neighbour_arrays, list(POINT_KEY), "left"),
            variograms,
            NETWORK_KEY,
        )
        .withColumn("estimate", estimate)
        .select(*POINT_KEY, "estimate.*", "variogram")
    )


def surface_uncertainty(
    samples: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    proposals: int = 3,
    spacing: float = 1.5,
    kriging: KrigingConfig = KrigingConfig(),
) -> DataFrame:
    """Krige each network's floor grid and rank the cells proposed for surveying in ``survey_next``.

    A cell ``is_surveyed`` if any network was sampled in it. Unsurveyed cells are ranked by descending
    uncertainty, then by descending depth within a gap. Surveyed cells are proposed only if a network has no
    unsurveyed ones, and are ranked by ``usefulness``: how far their 95% interval extends across the weak
    threshold. Each proposal is the best-ranked cell within ``spacing`` (non-maximum suppression).
    """
    clipped = with_clipped_signal(
        materialize(aggregate_best_signal(samples)), NETWORK_KEY, "best_signal"
    )
    points = materialize(
        clipped.select(*POINT_KEY, *alias_columns(best_signal="tamed"))
    )
    observed_cells = materialize(
        points.select(
            *NETWORK_KEY, *alias_columns(x="rint(x) + 0", y="rint(y) + 0")
        ).distinct()
    )
    surveyed = (
        observed_cells.select(*POSITION_KEY)
        .distinct()
        .withColumn("is_surveyed", lit(True))
    )
    cells = materialize(
        join_hot(
            _build_floor_cells(observed_cells, kriging), surveyed, POSITION_KEY, "left"
        ).fillna(False, ["is_surveyed"])
    )
    usefulness = 1.96 * col("uncertainty") - F.abs(col("predicted") - thresholds.weak)
    kriged = cells.join(
        krige(points, cells, fit_variograms(points, kriging), kriging), list(POINT_KEY)
    )
    scored_cells = materialize(kriged.withColumn("usefulness", usefulness))

    score = round_for_comparison("if(is_surveyed, usefulness, uncertainty)")
    sort_key = struct("is_surveyed", -score, -col("depth"), "x", "y")
    candidates = scored_cells.where("NOT is_surveyed OR usefulness > 0").select(
        *POINT_KEY, sort_key.alias("order")
    )
    candidate_pairs = join_nearby(
        candidates, candidates.withColumnRenamed("order", "rival"), NETWORK_KEY, spacing
    )
    local_maxima = (
        candidate_pairs.groupBy(*POINT_KEY, "order")
        .agg(*alias_columns(wins="bool_and(order <= rival)"))
        .where("wins")
    )
    all_surveyed = bool_and("order.is_surveyed").over(Window.partitionBy(*NETWORK_KEY))
    ranked = top_n_per_group(
        local_maxima, NETWORK_KEY, ["order"], proposals, "survey_next"
    ).withColumn("all_surveyed", all_surveyed)
    proposed = ranked.where("all_surveyed OR NOT order.is_surveyed")
    return scored_cells.drop("depth").join(
        proposed.select(*POINT_KEY, "survey_next"), list(POINT_KEY), "left"
    )


def _build_floor_cells(observed_cells: DataFrame, kriging: KrigingConfig) -> DataFrame:
    """Build the grid cells, each with its ``depth``: the row or column distance to where the network was observed."""
    margin_cells = join_hot(
        observed_cells,
        observed_cells.groupBy(*SITE_KEY).agg(*alias_columns(**EXTENT_AGGREGATES)),
        SITE_KEY,
    )
    for axis in "xy":
        shifted_coords = array(
            *(
                col(axis) + offset
                for offset in range(-kriging.margin, kriging.margin + 1)
            )
        )
        margin_cells = margin_cells.withColumn(axis, explode(shifted_coords)).where(
            f"{axis} BETWEEN {axis}_min AND {axis}_max"
        )
    row_gaps, column_gaps = (
        _fill_cell_gaps(observed_cells, axis, kriging.widest_hole) for axis in "xy"
    )
    inter_row_gaps = _fill_cell_gaps(
        observed_cells.unionByName(row_gaps.drop("depth")), "y", kriging.widest_hole
    ).drop("depth")
    cells_without_depth = margin_cells.select(*POINT_KEY).unionByName(inter_row_gaps)
    cells = row_gaps.unionByName(column_gaps).unionByName(
        cells_without_depth, allowMissingColumns=True
    )
    return cells.groupBy(*POINT_KEY).agg(
        *alias_columns(depth="coalesce(min(depth), 0)")
    )


def _fill_cell_gaps(cells: DataFrame, axis: str, max_gap: int) -> DataFrame:
    group_cols = [name for name in POINT_KEY if name != axis]
    return (
        OrderedGroups.of(cells, group_cols, [axis])
        .with_previous(before=axis)
        .rows()
        .where(f"{axis} - before BETWEEN 2 AND {max_gap + 1}")
        .withColumn("step", expr(f"explode(sequence(1, int({axis} - before) - 1))"))
        .select(
            *group_cols,
            *alias_columns(
                **{axis: "before + step"}, depth=f"least(step, {axis} - before - step)"
            ),
        )
    )


def _solve_kriging(
    neighbours: pd.Series,
    level: pd.Series,
    nugget: pd.Series,
    sill: pd.Series,
    length: pd.Series,
) -> pd.DataFrame:
    """Solve the kriging equations for a batch, vectorised over cells with the same number of neighbours."""
    result = np.column_stack([level, nugget + sill])
    neighbour_counts = neighbours.map(len).to_numpy() // 3
    for count in np.unique(neighbour_counts[neighbour_counts > 0]):
        mask = neighbour_counts == count
        dx, dy, signal = (
            np.stack(neighbours[mask].to_list())
            .reshape(-1, count, 3)
            .transpose(2, 0, 1)
        )
        means, nuggets, sills, lengths = (
            column[mask].to_numpy()[:, None] for column in (level, nugget, sill, length)
        )
        pairwise_dist = np.hypot(
            dx[:, :, None] - dx[:, None, :], dy[:, :, None] - dy[:, None, :]
        )
        neighbour_cov = sills[:, None] * np.exp(
            -pairwise_dist / lengths[:, None]
        ) + nuggets[:, None] * np.eye(count)
        cell_cov = sills * np.exp(-np.hypot(dx, dy) / lengths)
        weights = np.linalg.solve(neighbour_cov, cell_cov[:, :, None])[:, :, 0]
        result[mask] += np.column_stack(
            [(weights * (signal - means)).sum(1), -(weights * cell_cov).sum(1)]
        )
    return pd.DataFrame(
        {"predicted": result[:, 0], "uncertainty": np.sqrt(result[:, 1])}
    )
