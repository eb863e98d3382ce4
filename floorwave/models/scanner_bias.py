"""Estimation of the signal bias of each scanner model.

Fits signal = level + bias, with one level per (access point, position) and one bias per scanner model.
Eliminating the levels leaves a linear system with one equation per scanner model, whose coefficients are
sums over the points measured by more than one model.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from floorwave.algorithms.bounded import solve_groups
from floorwave.algorithms.linear import conjugate_gradient
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import AP_POINT_KEY

# Solve directly for up to this many scanner models; above that, use matrix-free conjugate gradient.
MAX_DIRECT_SOLVE_MODELS = 100


def estimate_scanner_bias(
    samples: DataFrame,
    runs: DataFrame,
    max_direct_models: int = MAX_DIRECT_SOLVE_MODELS,
) -> DataFrame:
    """Estimate each scanner model's ``bias`` as the minimum-norm least-squares solution."""
    scanners = runs.where("scanner_model != ''").select("run_id", "scanner_model")
    run_sample_counts = samples.groupBy("run_id").count().join(scanners, "run_id")
    models = materialize(
        run_sample_counts.groupBy("scanner_model").agg(
            *alias_columns(sample_count="sum(count)", run_count="count(*)")
        )
    )
    cells = (
        samples.join(scanners, "run_id")
        .groupBy(*AP_POINT_KEY, "scanner_model")
        .agg(*alias_columns(n="count(*)", value="avg(signal_avg)"))
    )
    solve = (
        _solve_directly if models.count() <= max_direct_models else _solve_iteratively
    )
    biases = models.join(solve(cells), "scanner_model", "left")
    return biases.select(
        *models.columns, *alias_columns(bias="round(coalesce(solution, 0), 6)")
    )


def _solve_directly(cells: DataFrame) -> DataFrame:
    """Aggregate the weight and weighted signal difference of each model pair, then solve the resulting small system."""
    weight_sql = "own.n / spot_n * other.n"
    model_pairs = (
        cells.groupBy(*AP_POINT_KEY)
        .agg(
            *alias_columns(
                spot_n="sum(n)", models="collect_list(struct(scanner_model, n, value))"
            )
        )
        .withColumn("own", explode("models"))
        .withColumn("other", explode("models"))
        .groupBy(
            *alias_columns(
                system="0L",
                model="own.scanner_model",
                other_model="other.scanner_model",
            )
        )
        .agg(
            *alias_columns(
                tie=f"sum({weight_sql})",
                pull=f"sum({weight_sql} * (own.value - other.value))",
            )
        )
        .where("model != other_model")
    )
    fields = ["model", "other_model", "tie", "pull"]
    schema = "scanner_model string, solution double"
    return solve_groups(model_pairs, ["system"], fields, _solve_min_norm, schema)


def _solve_min_norm(ties: list[tuple]) -> list[tuple]:
    model_index = {
        model: i for i, model in enumerate(sorted({pair[0] for pair in ties}))
    }
    laplacian = np.zeros((len(model_index), len(model_index)))
    rhs = np.zeros(len(model_index))
    for model, other_model, weight, weighted_diff in ties:
        laplacian[
            model_index[model], [model_index[model], model_index[other_model]]
        ] += (weight, -weight)
        rhs[model_index[model]] += weighted_diff
    return list(
        zip(model_index, np.linalg.lstsq(laplacian, rhs, rcond=1e-13)[0].tolist())
    )


def _solve_iteratively(cells: DataFrame) -> DataFrame:
    cells = materialize(cells)

    def with_matvec_product(state: DataFrame) -> DataFrame:
        direction_cells = cells.drop("value").join(
            state.select("scanner_model", *alias_columns(value="direction")),
            "scanner_model",
        )
        return state.join(
            _sum_deviations_by_model(direction_cells, "product"), "scanner_model"
        )

    equations = _sum_deviations_by_model(cells, "residual").withColumn("system", lit(0))
    return conjugate_gradient(equations, ["system"], with_matvec_product)


def _sum_deviations_by_model(cells: DataFrame, output_col: str) -> DataFrame:
    """Sum each model's deviations of ``value`` from the point mean over shared points, weighted by sample count."""
    shared_points = (
        cells.groupBy(*AP_POINT_KEY)
        .agg(*alias_columns(level="sum(n * value) / sum(n)", models="count(*)"))
        .where("models > 1")
    )
    return (
        join_hot(cells, shared_points, AP_POINT_KEY)
        .groupBy("scanner_model")
        .agg(expr("sum(n * (value - level))").alias(output_col))
    )
