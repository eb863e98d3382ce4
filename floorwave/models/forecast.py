"""Forecast which points will have a weak signal in a site's next survey."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, least, lit

from floorwave.algorithms.ordering import top_n_per_group
from floorwave.operators.history import aggregate_run_signals, get_run_start_times
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    POINT_KEY,
    RUN_KEY,
    SITE_KEY,
    Thresholds,
)

# Clip a reading's margin from the weak threshold to this limit; larger margins add no information.
MARGIN_LIMIT = 25


def forecast_weak_points(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the predicted ``weak_chance`` and actual ``is_weak`` for each point in a site's latest run.

    A logistic regression is trained on labels from the second-latest run, so no data leaks from any latest
    run. If the training set has fewer than two classes, fall back to the point's smoothed fraction of weak runs.
    """
    examples = materialize(_build_examples(samples, thresholds))
    train_df = examples.where("asked = 2")
    test_df = examples.where("asked = 1")
    if train_df.select("label").distinct().count() < 2:
        forecast = test_df.withColumn(
            "weak_chance", expr("(weak_runs + 0.1d) / (history_runs + 0.2d)")
        )
    else:
        predictions = (
            LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        forecast = predictions.withColumn(
            "weak_chance", vector_to_array(col("probability"))[1]
        )
    return forecast.select(
        *POINT_KEY, "history_runs", *alias_columns(is_weak="label = 1"), "weak_chance"
    )


def _build_examples(samples: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Label each point in the latest (``asked`` = 1) and second-latest (2) run, with features from earlier runs."""
    readings = aggregate_run_signals(samples)
    run_starts = get_run_start_times(readings)
    latest_runs = top_n_per_group(
        run_starts, SITE_KEY, [desc("run_start"), desc("run_id")], 2, "recency"
    )
    runs = run_starts.join(latest_runs.drop("run_start"), list(RUN_KEY), "left").fillna(
        3, ["recency"]
    )
    margin = greatest(
        least((col("best_signal") - thresholds.weak) / MARGIN_LIMIT, lit(1)), lit(-1)
    )
    history_filter = "FILTER (WHERE recency > asked)"
    return (
        join_hot(readings, runs, RUN_KEY)
        .select("*", *alias_columns(margin=margin, asked="explode(array(1, 2))"))
        .groupBy(*POINT_KEY, "asked")
        .agg(
            *alias_columns(
                label="max(double(margin < 0)) FILTER (WHERE recency = asked)",
                history_runs=f"count(*) {history_filter}",
                weak_runs=f"sum(int(margin < 0)) {history_filter}",
                mean_margin=f"avg(margin) {history_filter}",
                last_margin=f"max_by(margin, struct(run_start, run_id)) {history_filter}",
            )
        )
        .where("label IS NOT NULL AND history_runs > 0")
        .withColumn(
            "features",
            array_to_vector(
                expr("array(mean_margin, last_margin, weak_runs / history_runs)")
            ),
        )
    )
