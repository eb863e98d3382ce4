"""Sample aggregations per access point (AP)."""

from pyspark.sql import Column, DataFrame

from floorwave.algorithms.ordering import with_rank
from floorwave.functions.numbers import round_for_comparison, round_two_decimals
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import ACCESS_POINT_KEY, NETWORK_KEY, SITE_KEY, Keys


def compute_ap_stats(samples: DataFrame) -> DataFrame:
    """Compute unrounded statistics with one row per site, network and AP.

    Channel and radio type each take the first non-null value by ``sample_id`` (log order).
    """
    # min_by on strings forces a sort-based aggregation, so shrink the input with a hash aggregation first.
    partial_stats = samples.groupBy(*ACCESS_POINT_KEY, "channel", "radio_type").agg(
        *alias_columns(
            samples="count(*)",
            signal_sum="sum(signal_avg)",
            least="min(signal_avg)",
            greatest="max(signal_avg)",
        ),
        *alias_columns(
            stds="count(signal_std)",
            std_sum="sum(signal_std)",
            scans="sum(scan_count)",
            since="min(sample_id)",
        ),
    )
    return partial_stats.groupBy(*ACCESS_POINT_KEY).agg(
        *alias_columns(
            point_count="sum(samples)",
            avg_signal="sum(signal_sum) / sum(samples)",
            min_signal="min(least)",
            max_signal="max(greatest)",
            avg_std="try_divide(sum(std_sum), sum(stds))",
            total_scan_count="coalesce(sum(scans), 0)",
            channel="min_by(channel, since) FILTER (WHERE channel IS NOT NULL)",
            radio_type="min_by(radio_type, since) FILTER (WHERE radio_type IS NOT NULL)",
        )
    )


def ap_summary(ap_stats: DataFrame) -> DataFrame:
    """Rank the output of :func:`compute_ap_stats` by descending signal within each network, then round it."""
    ranked = with_rank(ap_stats, NETWORK_KEY, signal_desc_order())
    return ranked.withColumns(
        {name: round_two_decimals(name) for name in ("avg_signal", "avg_std")}
    )


def summarise_bssids(samples: DataFrame) -> DataFrame:
    """Compute unrounded statistics for each AP across all sites, ranked within its SSID."""
    summary = samples.groupBy("ssid", "bssid").agg(
        *alias_columns(
            point_count="count(*)",
            site_count="count(DISTINCT site_id)",
            avg_signal="avg(signal_avg)",
            min_signal="min(signal_avg)",
            max_signal="max(signal_avg)",
            avg_std="avg(signal_std)",
        )
    )
    return with_rank(summary, ["ssid"], signal_desc_order())


def compare_aps(samples: DataFrame, by: Keys = SITE_KEY) -> DataFrame:
    """Rank the BSSIDs in each group by mean signal, regardless of which networks they serve."""
    means = samples.groupBy(*by, "bssid").agg(
        *alias_columns(avg_signal="avg(signal_avg)", sample_count="count(*)")
    )
    return with_rank(means, by, signal_desc_order())


def list_distinct_aps(samples: DataFrame) -> DataFrame:
    """List each SSID's distinct APs across all sites, numbered in BSSID order, with the total AP count."""
    distinct_aps = materialize(samples.select("ssid", "bssid").distinct())
    totals = distinct_aps.groupBy("ssid").agg(*alias_columns(ap_count="count(*)"))
    return join_hot(
        with_rank(distinct_aps, ["ssid"], ["bssid"], "ap_no"), totals, ["ssid"]
    )


def signal_desc_order() -> list[Column | str]:
    """Return the sort order for APs: ``avg_signal`` descending, then BSSID."""
    return [-round_for_comparison("avg_signal"), "bssid"]
