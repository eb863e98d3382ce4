"""Predict an access point's signal at unsurveyed locations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from floorwave.algorithms.neighbours import join_nearby
from floorwave.models.outliers import FULL_SCALE, with_clipped_signal
from floorwave.operators.points import aggregate_mean_signal
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import ACCESS_POINT_KEY, AP_POINT_KEY

MIN_TRAINING_POINTS = 5

# Training points are averaged with Gaussian kernels of these bandwidths, truncated at the cutoff distance.
BANDWIDTHS = (0.6, 1.0, 2.0)
KERNEL_CUTOFF = 2.5
_NUM_FEATURES = len(BANDWIDTHS) + 2


def predict_signals(
    train_df: DataFrame, query_df: DataFrame, full_scale: float = FULL_SCALE
) -> DataFrame:
    """Return ``baseline`` and ``predicted`` for the points in ``query_df``, from ``mean_signal`` in ``train_df``.

    The baseline is the access point's mean signal. The model adds a linear blend of the local gradient and of
    kernel averages at several bandwidths, whose differences capture curvature. The blend weights are fitted
    across all access points by leave-one-out prediction of each training point from its neighbours. Every
    point is used at its exact position. A reading that deviates from the others by far more than ``full_scale``
    is clipped, and the larger the excess, the lower its access point's weight in the fit.
    """
    train_df = materialize(
        with_clipped_signal(train_df, ACCESS_POINT_KEY, "mean_signal", full_scale)
    )
    ap_weight = f"1 / (1 + pow(max(abs(mean_signal - tamed)) / {full_scale}, 2))"
    ap_stats = train_df.groupBy(*ACCESS_POINT_KEY).agg(
        *alias_columns(
            baseline="avg(mean_signal)",
            level="avg(tamed)",
            trust=ap_weight,
            points="count(*)",
        )
    )
    points = train_df.select(*AP_POINT_KEY, "tamed").unionByName(
        query_df.select(*AP_POINT_KEY), allowMissingColumns=True
    )
    points = materialize(
        join_hot(
            points,
            ap_stats.where(col("points") >= MIN_TRAINING_POINTS),
            ACCESS_POINT_KEY,
        )
    )
    examples = materialize(_with_neighbour_features(points))
    blend_weights = _fit_blend_weights(
        examples.where("tamed IS NOT NULL").withColumn("label", expr("tamed - level"))
    )
    predicted = sum(
        (col("terms")[i] * weight for i, weight in enumerate(blend_weights)),
        col("level"),
    )
    return examples.where("tamed IS NULL").select(
        *AP_POINT_KEY, "baseline", predicted.alias("predicted")
    )


def held_out_predictions(samples: DataFrame) -> DataFrame:
    """Hold out a fifth of the grid in a knight's-move pattern and predict it from the rest, for model evaluation."""
    points = materialize(aggregate_mean_signal(samples, ACCESS_POINT_KEY))
    is_held_out = expr("(floor(x) % 5 + 2 * (floor(y) % 5)) % 5 = 0")
    test_df = points.where(is_held_out).withColumnRenamed("mean_signal", "actual")
    return test_df.join(
        predict_signals(points.where(~is_held_out), test_df), list(AP_POINT_KEY)
    )


def _fit_blend_weights(examples: DataFrame) -> list[float]:
    """Fit ridge-regularised weighted least squares in one aggregation, skipping examples that could overflow."""
    variables = [*(f"terms[{i}]" for i in range(_NUM_FEATURES)), "label"]
    products = [
        f"trust * {left} * {right}" for left in variables[:-1] for right in variables
    ]
    finite_df = examples.where(
        " AND ".join(f"abs({variable}) < 1e100" for variable in variables)
    )
    sums = finite_df.agg(
        *(expr(f"coalesce(sum({product}), 0)") for product in products)
    ).first()
    normal_equations = np.reshape(sums, (_NUM_FEATURES, _NUM_FEATURES + 1))
    return np.linalg.lstsq(
        normal_equations[:, :-1] + np.eye(_NUM_FEATURES), normal_equations[:, -1]
    )[0].tolist()


def _with_neighbour_features(points: DataFrame) -> DataFrame:
    """Add features from each point's neighbouring training points, centred on the access point's mean level."""
    train_df = points.where("tamed IS NOT NULL").select(
        *AP_POINT_KEY, *alias_columns(near="tamed")
    )
    neighbours = join_nearby(
        points, train_df, ACCESS_POINT_KEY, KERNEL_CUTOFF
    ).selectExpr(
        *AP_POINT_KEY, "near - level AS lift", "near_x - x AS dx", "near_y - y AS dy"
    )
    kernel_weights = {
        f"w{i}": f"exp((dx * dx + dy * dy) / {-2 * bandwidth**2}d)"
        for i, bandwidth in enumerate(BANDWIDTHS)
    }
    kernel_averages = [
        f"sum({weight} * lift) / sum({weight})" for weight in kernel_weights
    ]

    def weighted_mean(term: str) -> str:
        return f"(sum(w1 * {term}) / sum(w1))"

    def gradient_correction(offset: str) -> str:
        """Use the local gradient to estimate the bias in the kernel average when neighbours lie to one side."""
        covariance = f"{weighted_mean(f'{offset} * lift')} - {weighted_mean(offset)} * {weighted_mean('lift')}"
        variance = (
            f"{weighted_mean(f'{offset} * {offset}')} - pow({weighted_mean(offset)}, 2)"
        )
        return f"{weighted_mean(offset)} * ({covariance}) / ({variance} + 0.1)"

    feature_exprs = [
        *kernel_averages,
        f"{gradient_correction('dx')} + {gradient_correction('dy')}",
        "1d",
    ]
    features_df = (
        neighbours.where("dx != 0 OR dy != 0")
        .select("*", *alias_columns(**kernel_weights))
        .groupBy(*AP_POINT_KEY)
        .agg(array(*map(expr, feature_exprs)).alias("terms"))
    )
    return points.join(features_df, list(AP_POINT_KEY), "left").withColumn(
        "terms", coalesce("terms", lit([0.0] * _NUM_FEATURES))
    )
