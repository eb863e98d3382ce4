"""Distributed solver for symmetric linear systems that are too large for a single task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from floorwave.runtime import (
    join_hot,
    alias_columns,
    release_staged_tables,
    stage_table,
)
from floorwave.settings import Keys

Transform = Callable[[DataFrame], DataFrame]


def conjugate_gradient(
    equations_df: DataFrame,
    system_keys: Keys,
    matvec: Transform,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Solve many positive semi-definite systems in parallel, adding a ``solution`` column to ``equations_df``.

    The input has one row per unknown, with its right-hand side in ``residual``. ``matvec`` must add a ``product``
    column holding the matrix times the ``direction`` column. Singular systems get the minimum-norm solution.
    A system has converged once its residual norm, relative to the initial one, is within ``tolerance``.
    """
    staged_df = None

    def stage_with_totals(df: DataFrame, **aggregations: str) -> DataFrame:
        nonlocal staged_df
        previous_df, staged_df = staged_df, stage_table(df)
        release_staged_tables(previous_df)
        return join_hot(
            staged_df,
            staged_df.groupBy(*system_keys).agg(*alias_columns(**aggregations)),
            system_keys,
        )

    state_df = equations_df.selectExpr(
        "*",
        "0d AS solution",
        "0d AS direction",
        "0d AS last_error",
        "0d AS first_error",
    )
    output_cols = [
        *(name for name in equations_df.columns if name != "residual"),
        "solution",
    ]
    solved_df = state_df.select(*output_cols).limit(0)
    while True:
        with_error_df = stage_with_totals(state_df, error="sum(residual * residual)")
        with_error_df = with_error_df.withColumn(
            "first_error", expr("if(first_error > 0, first_error, error)")
        )
        is_active = expr(f"error > first_error * {tolerance**2} AND NOT isnan(error)")
        num_active, num_finished = with_error_df.agg(
            count_if(is_active), count_if(~is_active)
        ).first()
        if num_finished:
            solved_df = solved_df.unionByName(
                stage_table(with_error_df.where(~is_active).select(*output_cols))
            )
        if not num_active:
            release_staged_tables(staged_df)
            return solved_df
        direction = expr(
            "residual + if(last_error > 0, error / last_error, 0) * direction"
        )
        with_product_df = matvec(
            with_error_df.where(is_active).withColumn("direction", direction)
        )
        step = expr("if(curvature > 0, error / curvature, NULL)")
        state_df = (
            stage_with_totals(with_product_df, curvature="sum(direction * product)")
            .withColumn(
                "solution", col("solution") + zeroifnull(step * col("direction"))
            )
            .withColumn("residual", zeroifnull(col("residual") - step * col("product")))
            .withColumn("last_error", col("error"))
            .select(*state_df.columns)
        )
