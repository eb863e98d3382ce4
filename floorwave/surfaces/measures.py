"""Coverage area and interpolation error metrics for a network's best-signal surface."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from floorwave.operators.points import aggregate_best_signal
from floorwave.runtime import materialize, alias_columns
from floorwave.settings import DEFAULT_THRESHOLDS, NETWORK_KEY, Thresholds
from floorwave.surfaces.layers import Layers, build_combined_layers
from floorwave.surfaces.raster import values_at


def is_below(threshold: float) -> Column:
    """Check whether a cell's ``z`` is below ``threshold``, rounding to six decimals so a plateau at the threshold is not."""
    return expr("rint(z * 1e6) / 1e6") < threshold


def compute_coverage_area(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the blind and weak cells of each network's surface and compute the fraction that is covered."""
    is_blind = is_below(thresholds.blind)
    is_uncovered = is_below(thresholds.weak)
    agg_exprs = alias_columns(
        cell_count="count(*)",
        blind_cells=count_if(is_blind),
        weak_cells=count_if(is_uncovered & ~is_blind),
        covered_share=count_if(~is_uncovered) / count("*"),
        mean_z="avg(z)",
    )
    return (
        build_combined_layers(samples, "max")
        .cells()
        .groupBy(*NETWORK_KEY)
        .agg(*agg_exprs)
    )


def compute_holdout_error(samples: DataFrame) -> DataFrame:
    """Compute each network's interpolation error on the held-out half of a checkerboard train/test split."""
    is_train = expr("pmod(floor(x), 2) = pmod(floor(y), 2)")
    points = materialize(aggregate_best_signal(samples))
    train_layers = Layers.of(
        points.where(is_train).withColumnRenamed("best_signal", "z"), NETWORK_KEY
    )
    error_exprs = {
        "tested_points": "count(*)",
        "mean_abs_error": "round(avg(abs(z - best_signal)), 6)",
        "max_abs_error": "round(max(abs(z - best_signal)), 6)",
    }
    error_stats = (
        values_at(train_layers.mesh(), points.where(~is_train), NETWORK_KEY)
        .groupBy(*NETWORK_KEY)
        .agg(*alias_columns(**error_exprs))
    )
    return error_stats.join(train_layers.summary(), list(NETWORK_KEY)).select(
        *NETWORK_KEY, *alias_columns(kept_points="point_count"), *error_exprs
    )
