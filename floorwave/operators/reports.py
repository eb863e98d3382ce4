"""Build coverage reports as tables and as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from floorwave.algorithms.ordering import OrderedGroups
from floorwave.functions.numbers import (
    round_for_comparison,
    format_decimal,
    finite_or_null,
    round_two_decimals,
)
from floorwave.functions.text import point_label
from floorwave.operators.access_points import signal_desc_order
from floorwave.operators.cleaning import filter_by_keys
from floorwave.operators.points import coverage_agg_exprs, aggregate_point_signals
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    SITE_KEY,
    Keys,
    Thresholds,
)

# Static strings used in the text report.
REPORT_TITLE = "WiFi Coverage Analysis Report"
REPORT_RULE = "=" * 40
LEVELS_HEADING = "Coverage Level Statistics:"
ALL_NETWORKS = "ALL"
NOT_AVAILABLE = "N/A"

UNKNOWN_LOCATION = "(unknown)"


def compute_coverage_stats(
    points: DataFrame,
    by: Keys = NETWORK_KEY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    **extra_aggs: Column | str,
) -> DataFrame:
    """Compute point counts and the rounded average signal per group, with any extra aggregate columns first."""
    stats = points.groupBy(*by).agg(
        *alias_columns(**extra_aggs), *coverage_agg_exprs(thresholds)
    )
    return stats.withColumn("average_signal", round_two_decimals("average_signal"))


def get_strongest_ap(
    ap_stats: DataFrame, by: Keys = NETWORK_KEY, across_networks: bool = False
) -> DataFrame:
    """Return the access point in ``ap_stats`` with the highest mean signal per group.

    If a group spans several networks, this is the first row of its access point summary: the strongest
    access point of the SSID that sorts first. ``across_networks`` selects the strongest overall instead.
    """
    sort_keys = (
        [*signal_desc_order(), "ssid"]
        if across_networks
        else ["ssid", *signal_desc_order()]
    )
    strongest = ap_stats.groupBy(*by).agg(
        min_by(struct("ssid", "bssid", "avg_signal"), struct(*sort_keys)).alias("ap")
    )
    columns = alias_columns(
        strongest_ssid="ap.ssid",
        strongest_bssid="ap.bssid",
        strongest_avg=round_two_decimals("ap.avg_signal"),
    )
    return strongest.select(*by, *columns)


def coverage_report(
    ap_stats: DataFrame,
    points: DataFrame,
    by: Keys = NETWORK_KEY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per group with its metrics, strongest access point, weakest point and least stable point.

    Takes access point statistics and a point rollup already grouped by ``by``, since the findings reuse them.
    """
    std_desc_order = when(
        isnotnull("mean_std"), struct(-round_for_comparison("mean_std"), "x", "y")
    )
    stats = compute_coverage_stats(
        points,
        by,
        thresholds,
        weakest="min(struct(best_signal, x, y))",
        unstable=min_by(struct("x", "y", "mean_std"), std_desc_order),
    )
    worst_point_cols = alias_columns(
        weakest_x="weakest.x",
        weakest_y="weakest.y",
        weakest_signal=round_two_decimals("weakest.best_signal"),
        unstable_x="unstable.x",
        unstable_y="unstable.y",
        unstable_std=round_two_decimals("unstable.mean_std"),
    )
    return (
        stats.join(get_strongest_ap(ap_stats, by), list(by))
        .select("*", *worst_point_cols)
        .drop("weakest", "unstable")
    )


def format_report_lines(
    report: DataFrame, network: str | None, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Format a per-site :func:`coverage_report` result as nine numbered lines per site."""

    def format_area(prefix: str, metric: str) -> Column:
        label = point_label(col(f"{prefix}_x"), col(f"{prefix}_y"), ", ")
        description = format_string(
            f"%s / {metric}=%s", label, format_decimal(f"{prefix}_{metric}")
        )
        return when(isnull(f"{prefix}_x"), NOT_AVAILABLE).otherwise(description)

    lines = array(
        lit(f"SSID Filter: {network or ALL_NETWORKS}"),
        format_string("Total Sampling Points: %d", "total_points"),
        format_string("Average Signal: %s", format_decimal("average_signal")),
        format_string(f"Weak Coverage Count (< {thresholds.weak:g}): %d", "weak_count"),
        format_string(f"Blind Spot Count (< {thresholds.blind:g}): %d", "blind_count"),
        format_string(
            f"Unstable Area Count (std > {thresholds.std:g}): %d", "unstable_count"
        ),
        format_string(
            "Strongest AP: %s / %s / avg=%s",
            "strongest_ssid",
            "strongest_bssid",
            format_decimal("strongest_avg"),
        ),
        format_string("Weakest Area: %s", format_area("weakest", "signal")),
        format_string("Most Unstable Area: %s", format_area("unstable", "std")),
    )
    return report.select("site_id", posexplode(lines)).select(
        "site_id", *alias_columns(line_no="pos + 1", line_text="col")
    )


def render_report_texts(lines: DataFrame, level_counts: DataFrame) -> DataFrame:
    """Render each site's report as a single ``text`` from its nine lines and up to five coverage level counts."""

    def concat_lines(
        df: DataFrame, order_col: str, line: Column, output_col: str
    ) -> DataFrame:
        sorted_lines = sort_array(collect_list(struct(order_col, line.alias("line"))))
        return df.groupBy("site_id").agg(
            array_join(sorted_lines["line"], "\n").alias(output_col)
        )

    body = concat_lines(lines, "line_no", col("line_text"), "body")
    counts = concat_lines(
        level_counts,
        "rank_no",
        format_string("%-9s %5d", "coverage_level", "sample_count"),
        "counts",
    )
    text = format_string(
        f"{REPORT_TITLE}\n{REPORT_RULE}\n%s\n\n{LEVELS_HEADING}\n%s", "body", "counts"
    )
    return body.join(counts, "site_id").select("site_id", text.alias("text"))


def build_requested_reports(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute coverage metrics for each request using its own site, SSID filter and thresholds."""
    # Valid samples never have an empty SSID, so the empty string is a safe sentinel for all networks.
    keyed_requests = requests.withColumn("ssid", expr("coalesce(ssid_filter, '')"))
    all_network_samples = filter_by_keys(
        samples, keyed_requests.where("ssid = ''").select(*SITE_KEY)
    ).withColumn("ssid", lit(""))
    points = materialize(
        aggregate_point_signals(
            filter_by_keys(samples, keyed_requests.select(*NETWORK_KEY)).unionByName(
                all_network_samples
            )
        )
    )
    totals = compute_coverage_stats(points).select(
        *NETWORK_KEY, "total_points", "average_signal"
    )
    request_stats = join_hot(keyed_requests, totals, NETWORK_KEY, "left").join(
        _count_threshold_violations(keyed_requests, points), "request_id"
    )
    return request_stats.select(
        "request_id",
        *alias_columns(
            filter_label=f"if(ssid = '', '{ALL_NETWORKS}', ssid)",
            status="if(total_points IS NULL, 'no_data', 'ok')",
            total_points="coalesce(total_points, 0)",
        ),
        "average_signal",
        "weak_count",
        "blind_count",
        "unstable_count",
    )


def with_location(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the campus and building of each row's site, defaulting to ``(unknown)`` where missing."""
    enriched = df.join(sites.select("site_id", "campus", "building"), "site_id", "left")
    return enriched.fillna(UNKNOWN_LOCATION, ["campus", "building"])


def build_campus_rollup(
    samples: DataFrame, sites: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Roll up coverage metrics, with all networks combined, to building, campus and grand total levels."""
    site_stats = (
        aggregate_point_signals(samples, SITE_KEY)
        .groupBy("site_id")
        .agg(*coverage_agg_exprs(thresholds))
    )
    agg_exprs = {
        "site_count": "count(*)",
        **{
            name: f"sum({name})"
            for name in ("total_points", "weak_count", "blind_count", "unstable_count")
        },
        "average_signal": "sum(average_signal * total_points) / sum(total_points)",
    }
    level_sql = (
        "CASE grouping_id() WHEN 0 THEN 'building' WHEN 1 THEN 'campus' ELSE 'all' END"
    )
    totals = (
        with_location(site_stats, sites)
        .rollup("campus", "building")
        .agg(*alias_columns(rollup_level=level_sql, **agg_exprs))
    )
    return totals.select("rollup_level", "campus", "building", *agg_exprs).fillna(
        "", ["campus", "building"]
    )


def _count_threshold_violations(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Count each request's weak, blind and unstable points without joining requests to points.

    Thresholds are unioned with the measured values and sort first on ties, so the running point count at
    a threshold is the number of points strictly below it. Standard deviations are negated so that the same
    logic counts the points above their threshold.
    """

    def build_threshold_struct(
        count_col: str, metric: str, threshold_name: str, sign: int = 1
    ) -> Column:
        value = coalesce(
            finite_or_null(col(f"{threshold_name}_threshold")),
            lit(getattr(DEFAULT_THRESHOLDS, threshold_name)),
        )
        return struct(
            *alias_columns(
                counts=lit(count_col), measure=lit(metric), value=value * sign
            )
        )

    threshold_structs = array(
        build_threshold_struct("weak_count", "signal", "weak"),
        build_threshold_struct("blind_count", "signal", "blind"),
        build_threshold_struct("unstable_count", "spread", "std", sign=-1),
    )
    value_counts = (
        points.select(
            *NETWORK_KEY,
            *alias_columns(
                signal="best_signal", spread=-round_for_comparison("mean_std")
            ),
        )
        .unpivot(list(NETWORK_KEY), ["signal", "spread"], "measure", "value")
        .where("value IS NOT NULL")
        .groupBy(*NETWORK_KEY, "measure", "value")
        .agg(*alias_columns(points="count(*)"))
    )
    combined = requests.select(
        *NETWORK_KEY,
        "request_id",
        inline(threshold_structs),
        *alias_columns(points="0L"),
    ).unionByName(value_counts, allowMissingColumns=True)
    return (
        OrderedGroups.of(
            combined,
            [*NETWORK_KEY, "measure"],
            ["value", "points", "request_id", "counts"],
        )
        .with_running_sums(below=col("points"))
        .rows()
        .where("request_id IS NOT NULL")
        .groupBy("request_id")
        .pivot("counts", ["weak_count", "blind_count", "unstable_count"])
        .max("below")
    )
