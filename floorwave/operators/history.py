"""Track changes to sites, points and access points across survey runs.

A site's runs are ordered by the timestamp of their earliest valid sample, then by run ID.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from floorwave.algorithms.ordering import OrderedGroups, top_n_per_group
from floorwave.functions.coverage import area_order, area_type
from floorwave.functions.numbers import round_for_comparison
from floorwave.functions.times import time_slot, utc_month
from floorwave.operators.points import coverage_agg_exprs, aggregate_point_signals
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    POSITION_KEY,
    POINT_KEY,
    RUN_KEY,
    SITE_KEY,
    AP_POINT_KEY,
    Keys,
    Thresholds,
)


def aggregate_run_signals(samples: DataFrame, key: Keys = POINT_KEY) -> DataFrame:
    """Compute ``best_signal`` per key and run, and materialize the result for reuse."""
    run_signals = samples.groupBy(*key, "run_id").agg(
        *alias_columns(best_signal="max(signal_avg)", logged_at="min(logged_at)")
    )
    return materialize(run_signals)


def get_run_start_times(samples: DataFrame) -> DataFrame:
    """Return each site's runs with ``run_start``, the timestamp of their earliest sample."""
    return samples.groupBy(*RUN_KEY).agg(*alias_columns(run_start="min(logged_at)"))


def get_latest_runs(samples: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` runs per site; ``recency`` is 1 for the most recent."""
    latest_runs = top_n_per_group(
        get_run_start_times(samples),
        SITE_KEY,
        [desc("run_start"), desc("run_id")],
        count,
        "recency",
    )
    return latest_runs.select(*RUN_KEY, "recency")


def compare_latest_runs(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each network's signal and area type in a site's last two runs, at positions sampled by both."""
    run_signals = aggregate_run_signals(samples)
    latest_signals = join_hot(run_signals, get_latest_runs(run_signals, 2), RUN_KEY)
    paired_signals = latest_signals.groupBy(*POINT_KEY).agg(
        *alias_columns(
            before_signal="max(if(recency = 2, best_signal, NULL))",
            after_signal="max(if(recency = 1, best_signal, NULL))",
        )
    )
    positions = paired_signals.groupBy(*POSITION_KEY).agg(
        *alias_columns(in_both="count(before_signal) > 0 AND count(after_signal) > 0")
    )
    type_delta = area_order(col("after_type")) - area_order(col("before_type"))
    return (
        join_hot(paired_signals, positions.where("in_both"), POSITION_KEY)
        .select(*POINT_KEY, "before_signal", "after_signal")
        .withColumns(
            {
                f"{run}_type": area_type(col(f"{run}_signal"), thresholds)
                for run in ("before", "after")
            }
        )
        .withColumn(
            "trend",
            when(type_delta > 0, "better")
            .when(type_delta < 0, "worse")
            .otherwise("same"),
        )
    )


def compute_coverage_trend(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute coverage metrics per network and UTC month, with the previous surveyed month's average signal."""
    group_keys = [*NETWORK_KEY, "month_start"]
    points = aggregate_point_signals(
        samples.withColumn("month_start", utc_month("logged_at")), group_keys
    )
    month_window = Window.partitionBy(*NETWORK_KEY).orderBy("month_start")
    return (
        points.groupBy(*group_keys)
        .agg(*coverage_agg_exprs(thresholds))
        .select(
            *group_keys, "total_points", "weak_count", "blind_count", "average_signal"
        )
        .withColumn("previous_average", lag("average_signal").over(month_window))
    )


def find_persistent_weak_points(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, min_streak: int = 2
) -> DataFrame:
    """Return the points that were weak in the last ``min_streak`` or more runs that sampled them.

    The streak consists of the runs after a point's last good reading, so it needs two aggregations and no sort.
    """
    run_signals = aggregate_run_signals(samples)
    signals_with_start = join_hot(
        run_signals, get_run_start_times(run_signals), RUN_KEY
    ).withColumn("run", struct("run_start", "run_id"))
    last_good_run = F.max(when(col("best_signal") >= thresholds.weak, col("run")))
    point_stats = signals_with_start.groupBy(*POINT_KEY).agg(
        *alias_columns(runs_seen="count(*)", last_good=last_good_run)
    )
    return (
        signals_with_start.where(col("best_signal") < thresholds.weak)
        .transform(
            join_hot, point_stats.where(col("runs_seen") >= min_streak), POINT_KEY
        )
        .where("last_good IS NULL OR run > last_good")
        .groupBy(*POINT_KEY, "runs_seen")
        .agg(
            *alias_columns(
                streak_runs="count(*)",
                since_run_id="min(run).run_id",
                streak_best="max(best_signal)",
            )
        )
        .where(col("streak_runs") >= min_streak)
    )


def compute_pooled_stability(samples: DataFrame) -> DataFrame:
    """Pool signal statistics over repeat visits per access point and position, weighted by scan count.

    ``within_std`` measures the noise between the scans of a visit and ``between_std`` the drift between visits.
    """
    weighted_mean_sql = "sum(scan_count * signal_avg) / sum(scan_count)"
    # Derive the weighted variance from Spark's running co-moments: one pass, without subtracting large squares.
    between_visits_sql = f"covar_pop(scan_count * signal_avg, signal_avg) - {weighted_mean_sql} * covar_pop(scan_count, signal_avg)"
    pooled = (
        samples.where("signal_std IS NOT NULL AND scan_count > 0")
        .groupBy(*AP_POINT_KEY)
        .agg(
            *alias_columns(
                sample_count="count(*)",
                total_scans="sum(scan_count)",
                pooled_mean=weighted_mean_sql,
                noise="sum(scan_count * signal_std * signal_std) / sum(scan_count)",
                drift=f"greatest(({between_visits_sql}) / avg(scan_count), 0)",
            )
        )
    )
    variances = {
        "within_std": "noise",
        "between_std": "drift",
        "pooled_std": "noise + drift",
    }
    std_cols = {
        name: F.round(round_for_comparison(f"sqrt({variance})"), 4)
        for name, variance in variances.items()
    }
    return (
        pooled.where("sample_count >= 2").withColumns(std_cols).drop("noise", "drift")
    )


def detect_ap_churn(samples: DataFrame) -> DataFrame:
    """Return the access points detected in only one of two consecutive runs, at positions sampled by both."""
    run_signals = aggregate_run_signals(samples, AP_POINT_KEY).withColumnRenamed(
        "run_id", "heard_in"
    )
    runs = get_run_start_times(run_signals.withColumnRenamed("heard_in", "run_id"))
    run_pairs = materialize(
        OrderedGroups.of(runs, SITE_KEY, ["run_start", "run_id"])
        .with_previous(previous_run_id="run_id")
        .rows()
        .where("previous_run_id IS NOT NULL")
        .select(
            *RUN_KEY,
            "previous_run_id",
            explode(array("run_id", "previous_run_id")).alias("heard_in"),
        )
    )
    paired_signals = join_hot(run_signals, run_pairs, ["site_id", "heard_in"])
    in_both_runs = "min(heard_in) != max(heard_in)"
    shared_positions = (
        paired_signals.groupBy(*RUN_KEY, "x", "y")
        .agg(*alias_columns(is_shared=in_both_runs))
        .where("is_shared")
    )
    return (
        join_hot(paired_signals, shared_positions, [*RUN_KEY, "x", "y"])
        .groupBy(*RUN_KEY, "ssid", "bssid", "previous_run_id")
        .agg(
            *alias_columns(
                stayed=in_both_runs,
                change_type="if(min(heard_in) = run_id, 'appeared', 'vanished')",
                heard_points="count(*)",
                best_signal="max(best_signal)",
            )
        )
        .where("NOT stayed")
        .drop("stayed")
    )


def build_channel_history(samples: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each access point's channel, with version numbers and validity periods."""
    ap_key = ["site_id", "bssid"]
    change_flag = expr("int(channel IS DISTINCT FROM previous_channel)")
    versions = materialize(
        OrderedGroups.of(
            _compact_channel_samples(samples, ap_key),
            ap_key,
            ["logged_at", "sample_id"],
        )
        .with_previous(previous_channel="channel")
        .with_running_sums(version_no=change_flag)
        .rows()
        .groupBy(*ap_key, "version_no", "channel")
        .agg(
            *alias_columns(
                valid_from="min(logged_at)", sample_count="sum(sample_count)"
            )
        )
    )
    end_times = versions.select(
        *ap_key, *alias_columns(version_no="version_no - 1", valid_to="valid_from")
    )
    periods = versions.join(end_times, [*ap_key, "version_no"], "left")
    return periods.select(
        *ap_key, "version_no", "channel", "valid_from", "valid_to", "sample_count"
    )


def _compact_channel_samples(samples: DataFrame, ap_key: Keys) -> DataFrame:
    """Collapse each hour in which an access point used a single channel to one row, leaving fewer rows to sort."""
    hour_key = [*ap_key, "hour"]
    channel_samples = samples.where("channel IS NOT NULL").withColumn(
        "hour", time_slot("logged_at", 3600)
    )
    hourly_channels = materialize(
        channel_samples.groupBy(*hour_key, "channel").agg(
            *alias_columns(
                logged_at="min(logged_at)",
                sample_id="min(sample_id)",
                sample_count="count(*)",
            )
        )
    )
    multi_channel_hours = hourly_channels.groupBy(*hour_key).count().where("count > 1")
    uncompacted = join_hot(
        channel_samples, multi_channel_hours, hour_key, "left_semi"
    ).withColumn("sample_count", lit(1))
    return hourly_channels.join(multi_channel_hours, hour_key, "left_anti").unionByName(
        uncompacted.select(*hourly_channels.columns)
    )
