"""Source tables for maps and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, expr, inline, posexplode, row_number

from floorwave.functions.coverage import area_type, coverage_level, level_order
from floorwave.functions.text import point_label
from floorwave.runtime import join_hot, alias_columns
from floorwave.settings import DEFAULT_THRESHOLDS, NETWORK_KEY, Keys, Thresholds

HISTOGRAM_BINS = 10
EDGE_TOLERANCE = 1e-9


def label_sampling_points(points: DataFrame, by: Keys) -> DataFrame:
    """Return each point with its best signal and a display label."""
    return points.select(
        *by,
        "x",
        "y",
        "best_signal",
        *alias_columns(point_label=point_label(col("x"), col("y"))),
    )


def classify_points(
    points: DataFrame,
    by: Keys = NETWORK_KEY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign a map legend class to every point, including those with normal coverage."""
    map_class = area_type(col("best_signal"), thresholds, weak_label="Weak")
    return points.select(
        *by, "x", "y", "best_signal", *alias_columns(map_class=map_class)
    )


def level_histogram(samples: DataFrame, by: Keys = NETWORK_KEY) -> DataFrame:
    """Count samples per observed coverage level and rank by descending count, with better levels first on ties."""
    grouped = samples.groupBy(
        *by, *alias_columns(coverage_level=coverage_level(col("signal_avg")))
    )
    rank_window = Window.partitionBy(*by).orderBy(
        desc("sample_count"), level_order(col("coverage_level"))
    )
    counts = grouped.agg(*alias_columns(sample_count="count(*)"))
    return counts.withColumn("rank_no", row_number().over(rank_window).cast("bigint"))


def signal_histogram(
    points: DataFrame, by: Keys = NETWORK_KEY, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's points in equal-width bins between its minimum and maximum best signal.

    Empty bins are included, and the last bin includes its upper edge. If a group has only one distinct
    value, the range is padded by 0.5 percentage points on each side.
    """
    padding = "if(min(best_signal) = max(best_signal), 0.5, 0)"
    ranges = points.groupBy(*by).agg(
        *alias_columns(
            low=f"min(best_signal) - {padding}", high=f"max(best_signal) + {padding}"
        )
    )
    bin_no = f"int(least(floor(try_divide(best_signal - low + {EDGE_TOLERANCE}, high - low) * {bins}), {bins - 1}))"
    return (
        join_hot(points, ranges, by)
        .withColumn("bin_no", expr(bin_no))
        .groupBy(*by, "low", "high")
        .agg(
            array(*(expr(f"count_if(bin_no = {i})") for i in range(bins))).alias(
                "counts"
            )
        )
        .select("*", posexplode("counts").alias("bin_no", "point_count"))
        .select(
            *by,
            "bin_no",
            *alias_columns(
                bin_low=f"low + bin_no * (high - low) / {bins}",
                bin_high=f"low + (bin_no + 1) * (high - low) / {bins}",
            ),
            "point_count",
        )
    )


def sweep_thresholds(
    points: DataFrame, thresholds: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """For each SSID and candidate threshold, count the points below the threshold and the sites affected."""
    below_counts = [
        expr(
            f"struct({threshold} AS threshold, count_if(best_signal < {threshold}) AS below)"
        )
        for threshold in thresholds
    ]
    return (
        points.groupBy(*NETWORK_KEY)
        .agg(*alias_columns(site_points="count(*)", sweep=array(*below_counts)))
        .select("ssid", "site_points", inline("sweep"))
        .groupBy("ssid", "threshold")
        .agg(
            *alias_columns(
                points_below="sum(below)",
                share_below="sum(below) / sum(site_points)",
                sites_affected="count_if(below > 0)",
            )
        )
    )
