"""Cross-site statistics computed from mergeable sketches and map-side partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, hll_sketch_agg, percentile_approx

from floorwave.functions.times import utc_month
from floorwave.operators.reports import with_location
from floorwave.operators.scans import get_valid_records
from floorwave.runtime import materialize, alias_columns

ALL = "(all)"

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_ap_sketches(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the BSSIDs detected per campus and UTC month. Sketches can be persisted."""
    bssid_counts = samples.groupBy(
        "site_id", utc_month("logged_at").alias("month"), "bssid"
    ).count()
    return (
        with_location(bssid_counts, sites)
        .groupBy("campus", date_format("month", "yyyy-MM").alias("period"))
        .agg(
            *alias_columns(
                sample_count="sum(count)", sketch=hll_sketch_agg("bssid", SKETCH_BITS)
            )
        )
    )


def estimate_distinct_aps(sketches: DataFrame) -> DataFrame:
    """Estimate distinct BSSIDs per campus and month, with subtotals and a grand total, from :func:`build_ap_sketches`."""
    agg_exprs = alias_columns(
        sample_count="sum(sample_count)",
        approx_aps="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return (
        sketches.cube("campus", "period")
        .agg(*agg_exprs)
        .fillna(ALL, ["campus", "period"])
    )


def estimate_signal_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each network's raw signals."""
    quantiles = percentile_approx("signal", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    agg_exprs = alias_columns(
        record_count="count(*)", p05=quantiles[0], p50=quantiles[1], p95=quantiles[2]
    )
    return get_valid_records(records).groupBy("ssid").agg(*agg_exprs)


def find_frequent_networks(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the SSIDs that account for at least ``min_share`` of all valid records.

    The counts are exact. Counting by SSID combines map-side and costs far less than deduplicating the
    records, so a sketch would save nothing.
    """
    counts = materialize(
        get_valid_records(records)
        .groupBy("ssid")
        .agg(*alias_columns(approx_records="count(*)"))
    )
    with_total = counts.withColumn(
        "total_records", counts.agg(F.sum("approx_records")).scalar()
    )
    return with_total.where(col("approx_records") / col("total_records") >= min_share)
