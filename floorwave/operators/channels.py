"""Channel usage, co-channel interference between access points (APs), and channel planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from floorwave.algorithms.colouring import stable_colouring
from floorwave.algorithms.neighbours import self_join_pairs
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    ACCESS_POINT_KEY,
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    SITE_KEY,
    Thresholds,
)

# All 2.4 GHz channels, and the three that do not overlap.
LOW_BAND_CHANNELS = [str(channel) for channel in range(1, 15)]
NON_OVERLAPPING_CHANNELS = ["1", "6", "11"]

UNKNOWN = "unknown"


def compute_channel_usage(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each site's BSSIDs by channel and radio type, taking both from each BSSID's latest sample."""
    latest_config_sql = (
        "max_by(struct(channel, radio_type), struct(logged_at, sample_id))"
    )
    usage = materialize(
        samples.groupBy("site_id", "bssid")
        .agg(
            *alias_columns(
                latest=latest_config_sql,
                is_strong=F.max("signal_avg") >= thresholds.weak,
            )
        )
        .select("site_id", "latest.*", "is_strong")
        .fillna(UNKNOWN, ["channel", "radio_type"])
        .groupBy("site_id", "channel", "radio_type")
        .agg(*alias_columns(ap_count="count(*)", strong_aps="count_if(is_strong)"))
    )
    totals = usage.groupBy("site_id").agg(*alias_columns(site_aps="sum(ap_count)"))
    return join_hot(usage, totals, SITE_KEY).select(
        "site_id",
        "channel",
        "radio_type",
        "ap_count",
        *alias_columns(ap_share="ap_count / site_aps"),
        "strong_aps"
    )


def compute_cochannel_overlap(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find BSSID pairs detected on the same channel in the same visit, both at or above the blind threshold.

    The weaker of the two signals is used as the measure of interference.
    """
    join_key = ["site_id", "visit_id", "channel"]
    ap_signals = materialize(
        samples.where(
            col("channel").isNotNull() & (col("signal_avg") >= thresholds.blind)
        )
        .groupBy(*join_key, "bssid")
        .agg(*alias_columns(level="max(signal_avg)"))
    )
    return (
        self_join_pairs(ap_signals, join_key, "bssid")
        .withColumn("weaker", least("level_a", "level_b"))
        .groupBy("site_id", "channel", "bssid_a", "bssid_b")
        .agg(
            *alias_columns(
                shared_visits="count(*)",
                mean_weaker="avg(weaker)",
                max_weaker="max(weaker)",
            )
        )
    )


def plan_channels(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign channel 1, 6 or 11 to each 2.4 GHz AP so that no single AP can reduce its overlap by switching.

    Two APs in a network overlap once for each position where both are at or above the blind threshold.
    Overlaps are summed from per-position AP counts, which avoids generating pairs.
    """
    low_band_aps = materialize(
        samples.where("channel IS NOT NULL")
        .groupBy(*ACCESS_POINT_KEY)
        .agg(
            *alias_columns(old_channel="max_by(channel, struct(logged_at, sample_id))")
        )
        .where(col("old_channel").isin(LOW_BAND_CHANNELS))
    )
    covered_positions = (
        samples.where(col("signal_avg") >= thresholds.blind)
        .select(*ACCESS_POINT_KEY, "x", "y")
        .distinct()
        .join(low_band_aps, list(ACCESS_POINT_KEY))
        .select(*NETWORK_KEY, *alias_columns(member="bssid", place="struct(x, y)"))
    )
    colouring = stable_colouring(
        covered_positions, NETWORK_KEY, len(NON_OVERLAPPING_CHANNELS)
    ).withColumnRenamed("member", "bssid")
    assignments = low_band_aps.join(colouring, list(ACCESS_POINT_KEY), "left").fillna(
        0, ["colour", "meetings", "clashes"]
    )
    new_channel = lit(NON_OVERLAPPING_CHANNELS)[col("colour")]
    return assignments.select(
        *ACCESS_POINT_KEY,
        "old_channel",
        *alias_columns(
            total_overlap="meetings", new_channel=new_channel, left_overlap="clashes"
        )
    )
