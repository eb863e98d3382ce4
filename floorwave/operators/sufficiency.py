"""Evaluation of how many repeated scans a visit needs.

A *reading* is the aggregated signal of one network in one visit. It changes only on scans that detect the
network, so it is computed incrementally with running sums instead of once per scan limit. This keeps one long
visit from multiplying the rows of a site's short visits. A site's scan numbers are dense-ranked from 1 as
``step``, and each row is valid for the interval [``step``, ``until``), which is open-ended if ``until`` is null.
Every window partition holds at most one row per scan number, however many records or access points a visit has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    zeroifnull,
)

from floorwave.functions.coverage import area_type, is_unstable
from floorwave.functions.numbers import round_two_decimals
from floorwave.operators.scans import get_valid_records
from floorwave.runtime import join_hot, materialize, alias_columns, stage_table
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    SAMPLE_KEY,
    SITE_KEY,
    VISIT_KEY,
    Thresholds,
)

READING_KEY = (*VISIT_KEY, "ssid")


def evaluate_scan_sufficiency(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Measure, per site and ``scan_limit``, how the results would change if every visit stopped after that scan.

    The limits are the scan numbers of the site's valid records. Readings first detected after the limit count towards
    ``unheard_count``; the rest are compared with their result over all scans by area type, stability and signal.
    """
    scans = materialize(
        get_valid_records(records, *VISIT_KEY, "scan_no")
        .groupBy(*SAMPLE_KEY, "scan_no")
        .agg(
            *alias_columns(
                records="count(*)", mean="avg(signal)", variance="var_pop(signal)"
            )
        )
    )
    scan_numbers = scans.select(*SITE_KEY, "scan_no").distinct()
    scan_limits = stage_table(
        scan_numbers.withColumn(
            "step", row_number().over(Window.partitionBy(*SITE_KEY).orderBy("scan_no"))
        )
    )
    readings = _compute_running_readings(
        _compute_running_samples(join_hot(scans, scan_limits, [*SITE_KEY, "scan_no"]))
    )
    site_window = Window.partitionBy(*SITE_KEY)
    total_count = F.sum("begun").over(site_window)
    detected_count = F.sum("begun").over(site_window.orderBy("step"))
    return (
        _compare_to_final_readings(readings, thresholds)
        .join(scan_limits, [*SITE_KEY, "step"])
        .select(
            *SITE_KEY,
            *alias_columns(
                scan_limit="scan_no",
                reading_count=total_count,
                unheard_count=total_count - detected_count,
            ),
            "type_changes",
            "stability_changes",
            *alias_columns(mean_abs_error=col("error") / detected_count),
        )
    )


def _compute_running_samples(scans: DataFrame) -> DataFrame:
    """Compute each sample's rounded running mean and standard deviation at every scan that detected its access point."""
    sample_window = Window.partitionBy(*SAMPLE_KEY).orderBy("step")

    def running_mean(value: Column) -> Column:
        return F.sum(col("records") * value).over(sample_window) / F.sum(
            "records"
        ).over(sample_window)

    # Centre on the first scan's mean before squaring, to avoid catastrophic cancellation on a steady signal.
    centred = scans.withColumn(
        "offset", col("mean") - first("mean").over(sample_window)
    )
    offset = col("offset")
    variance = running_mean(col("variance") + offset**2) - running_mean(offset) ** 2
    running_cols = alias_columns(
        until=lead("step").over(sample_window),
        signal_avg=running_mean(col("mean")),
        signal_std=sqrt(greatest(variance, lit(0.0))),
    )
    rounded_cols = {
        name: round_two_decimals(name) for name in ("signal_avg", "signal_std")
    }
    return centred.select(*READING_KEY, "step", *running_cols).withColumns(rounded_cols)


def _compute_running_readings(samples: DataFrame) -> DataFrame:
    """Compute each reading's ``signal`` and ``mean_std`` at the steps where they may change.

    A sample is forward-filled over the scans that missed it, up to its next detection. Its final state is
    carried forward by the window instead of being exploded into more rows.
    """

    def filtered_aggs(prefix: str, condition: str) -> list[Column]:
        aggs = {
            "best": "max(signal_avg)",
            "deviations": "sum(signal_std)",
            "count": "count(*)",
        }
        return alias_columns(
            **{
                f"{prefix}_{name}": f"{agg_sql} FILTER (WHERE {condition})"
                for name, agg_sql in aggs.items()
            }
        )

    def combined_total(name: str) -> Column:
        return zeroifnull(f"passing_{name}") + zeroifnull(
            F.sum(f"final_{name}").over(reading_window)
        )

    reading_window = Window.partitionBy(*READING_KEY).orderBy("step")
    signal = greatest("passing_best", F.max("final_best").over(reading_window))
    return (
        samples.withColumn("step", _explode_steps())
        .groupBy(*READING_KEY, "step")
        .agg(
            *filtered_aggs("passing", "until IS NOT NULL"),
            *filtered_aggs("final", "until IS NULL"),
        )
        .select(
            *READING_KEY,
            "step",
            *alias_columns(
                signal=signal,
                mean_std=combined_total("deviations") / combined_total("count"),
            ),
        )
    )


def _compare_to_final_readings(
    readings: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Per site and step, count new readings (``begun``) and compare all readings so far with their final results."""
    reading_window = Window.partitionBy(*READING_KEY).orderBy("step")
    unbounded_window = reading_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    classification_cols = alias_columns(
        area=area_type(col("signal"), thresholds),
        unstable=is_unstable("mean_std", thresholds),
    )
    state = struct("signal", *classification_cols)
    interval_cols = alias_columns(
        until=lead("step").over(reading_window),
        begins=lag("step").over(reading_window).isNull(),
    )
    diff_aggs = {
        "type_changes": "count_if(now.area != final.area)",
        "stability_changes": "count_if(now.unstable != final.unstable)",
        "error": "sum(abs(now.signal - final.signal))",
    }
    return (
        readings.select(
            *SITE_KEY,
            "step",
            *interval_cols,
            *alias_columns(now=state, final=last(state).over(unbounded_window)),
        )
        .groupBy(*SITE_KEY, "step", "until")
        .agg(*alias_columns(begun="count_if(begins)", **diff_aggs))
        .select(
            *SITE_KEY,
            "begun",
            *diff_aggs,
            *alias_columns(since="step", step=_explode_steps()),
        )
        .groupBy(*SITE_KEY, "step")
        .agg(
            *alias_columns(
                begun="sum(if(step = since, begun, 0))",
                **{name: F.sum(name) for name in diff_aggs},
            )
        )
    )


def _explode_steps() -> Column:
    return explode(expr("sequence(step, coalesce(until - 1, step))"))
