"""Survey route planning, comparison of runs with their plans, and resurvey routes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from floorwave.algorithms.ordering import OrderedGroups, with_rank
from floorwave.functions.coverage import is_unstable
from floorwave.functions.geometry import distance, route_position, route_step
from floorwave.functions.numbers import finite_or_null
from floorwave.operators.points import aggregate_point_signals
from floorwave.runtime import join_hot, materialize, alias_columns, spread
from floorwave.settings import DEFAULT_THRESHOLDS, POSITION_KEY, SITE_KEY, Thresholds

_STEPS_PER_CHUNK = 10_000


def build_survey_plan(runs: DataFrame) -> DataFrame:
    """Return one row per step of each run's route. Long runs are split into chunks and generated in parallel."""
    x, y, lap_no = route_position(col("step_no"), col("grid_width"), col("grid_height"))
    chunks = runs.where("least(grid_width, grid_height, num_samples) >= 1").withColumn(
        "first_step",
        expr(f"explode(sequence(0L, num_samples - 1, {_STEPS_PER_CHUNK}))"),
    )
    step_expr = expr(
        f"explode(sequence(first_step, least(first_step + {_STEPS_PER_CHUNK}, num_samples) - 1))"
    )
    steps = spread(chunks, "run_id", "first_step").withColumn("step_no", step_expr)
    return steps.select(
        "run_id", "step_no", "site_id", *alias_columns(x=x, y=y, lap_no=lap_no)
    )


def compare_visits_to_plan(dumps: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each run's n-th visit to its n-th planned position and compute the distance between them."""
    visits = dumps.groupBy("run_id", "visit_id").agg(
        *alias_columns(first="min(struct(captured_at, dump_id, x, y))")
    )
    ranked_visits = with_rank(
        visits.select("run_id", "visit_id", "first.*"),
        ["run_id"],
        ["captured_at", "dump_id"],
    )
    step_no = col("rank_no") - 1
    planned_x, planned_y, _ = route_position(
        step_no, col("grid_width"), col("grid_height")
    )
    position_cols = alias_columns(
        step_no=step_no,
        reported_x="x",
        reported_y="y",
        planned_x=planned_x,
        planned_y=planned_y,
    )
    return (
        ranked_visits.join(runs, "run_id", "left")
        .select("run_id", "visit_id", *position_cols)
        .withColumn(
            "off_by",
            finite_or_null(
                distance("reported_x", "reported_y", "planned_x", "planned_y")
            ),
        )
    )


def compute_run_completeness(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Count each run's planned, sampled, missing and off-plan points, and find its first missing step.

    Sampled positions are mapped back to step numbers, which avoids generating the full plan.
    """
    plan_size_sql = "greatest(0, least(num_samples, bigint(greatest(grid_width, 0)) * greatest(grid_height, 0)))"
    plans = runs.select(
        "run_id",
        "grid_width",
        "grid_height",
        *alias_columns(planned_points=plan_size_sql),
    )
    step = route_step(col("x"), col("y"), col("grid_width"), col("grid_height"))
    visited = materialize(
        samples.select("run_id", "x", "y")
        .distinct()
        .join(plans, "run_id")
        .select("run_id", when(step < col("planned_points"), step).alias("step"))
    )
    counts = visited.groupBy("run_id").agg(
        *alias_columns(
            sampled_points="count(step)",
            off_plan_points="count_if(step IS NULL)",
            first_step="min(step)",
        )
    )
    on_plan = visited.where("step IS NOT NULL")
    gaps = on_plan.withColumn("step", col("step") + 1).join(
        on_plan, ["run_id", "step"], "left_anti"
    )
    return (
        plans.join(counts, "run_id", "left")
        .join(
            gaps.groupBy("run_id").agg(*alias_columns(first_gap="min(step)")),
            "run_id",
            "left",
        )
        .fillna(0, ["sampled_points", "off_plan_points"])
        .selectExpr(
            "run_id",
            "planned_points",
            "sampled_points",
            "planned_points - sampled_points AS missing_points",
            "off_plan_points",
            "CASE WHEN sampled_points < planned_points THEN if(first_step = 0, first_gap, 0) END AS resume_step",
        )
    )


def plan_resurvey_route(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Plan a serpentine route through each site's weak or unstable points, with the cumulative distance."""
    weak = col("best_signal") < thresholds.weak
    unstable = is_unstable("mean_std", thresholds)
    reason = when(weak & unstable, "both").when(weak, "weak").otherwise("unstable")
    stops = materialize(
        aggregate_point_signals(samples, SITE_KEY)
        .where(weak | unstable)
        .select(*POSITION_KEY, reason.alias("reason"))
    )
    lanes = with_rank(stops.select("site_id", "y").distinct(), SITE_KEY, ["y"], "lane")
    return (
        OrderedGroups.of(
            join_hot(stops, lanes, ["site_id", "y"]),
            SITE_KEY,
            ["y", expr("if(lane % 2 = 1, x, -x)")],
        )
        .with_previous(from_x="x", from_y="y")
        .with_running_sums(
            stop_no=lit(1), walked=zeroifnull(distance("x", "y", "from_x", "from_y"))
        )
        .rows()
        .select(*POSITION_KEY, "reason", "stop_no", "walked")
    )
