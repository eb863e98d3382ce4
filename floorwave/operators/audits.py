"""Audits for issues that silently distort coverage metrics: lookalike SSIDs, legacy scanners and hardware bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate

from floorwave.functions.coverage import area_type
from floorwave.functions.text import trim_white_space
from floorwave.operators.dumps import parse_dumps
from floorwave.operators.points import aggregate_point_signals
from floorwave.runtime import join_hot, materialize, alias_columns
from floorwave.settings import (
    ACCESS_POINT_KEY,
    DEFAULT_THRESHOLDS,
    NETWORK_KEY,
    POINT_KEY,
    Thresholds,
)


def find_lookalike_networks(samples: DataFrame) -> DataFrame:
    """Find SSIDs that differ from a more common one at the same site only in case, accents, width or padding.

    ``own_aps`` counts the BSSIDs that never use the canonical (most common) SSID. If it is 0, the SSID is just
    a spelling variant that splits one network's metrics; otherwise it may be a spoofed network.
    """
    lookalike_key = ["site_id", "looks_like"]
    collated_ssid = collate(trim_white_space("ssid"), "UNICODE_CI_AI")
    aps = materialize(samples.groupBy(*ACCESS_POINT_KEY).count())
    variants = (
        aps.groupBy(*NETWORK_KEY)
        .agg(*alias_columns(samples="sum(count)"))
        .withColumn("looks_like", collated_ssid)
    )
    canonical_ssids = variants.groupBy(*lookalike_key).agg(
        *alias_columns(usual_ssid="min_by(ssid, struct(-samples, ssid))")
    )
    shared_ap_lookup = aps.select(
        "site_id", "bssid", *alias_columns(usual_ssid="ssid", is_shared="true")
    )
    return (
        join_hot(
            aps,
            variants.join(canonical_ssids, lookalike_key).where("ssid != usual_ssid"),
            NETWORK_KEY,
        )
        .join(shared_ap_lookup, ["site_id", "usual_ssid", "bssid"], "left")
        .groupBy(*NETWORK_KEY, "usual_ssid")
        .agg(
            *alias_columns(
                sample_count="sum(count)",
                ap_count="count(*)",
                own_aps="count_if(is_shared IS NULL)",
            )
        )
    )


def find_mislabelled_access_points(dumps: DataFrame) -> DataFrame:
    """Find the incorrect SSIDs that legacy scanners logged for each access point, so their logs can be repaired.

    ``own_ssid`` is the correct SSID, or null for a hidden network. ``share`` is the fraction of records with
    that ``logged_ssid`` and BSSID that belong to ``own_ssid``; if it is 1, those rows can safely be relabelled.
    """
    logged_key = ["site_id", "bssid", "logged_ssid"]
    records = parse_dumps(dumps.select("dump_id", "site_id", "dump_text"), "carry")
    counts = materialize(
        records.withColumnRenamed("ssid", "logged_ssid")
        .groupBy(*logged_key, "own_ssid")
        .agg(*alias_columns(record_count="count(*)"))
    )
    totals = counts.groupBy(*logged_key).agg(*alias_columns(total="sum(record_count)"))
    mislabelled = join_hot(
        counts.where("own_ssid IS DISTINCT FROM logged_ssid"), totals, logged_key
    )
    return mislabelled.select(
        *counts.columns, *alias_columns(share="record_count / total")
    )


def find_bias_corrected_changes(
    samples: DataFrame,
    runs: DataFrame,
    biases: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find the points whose area type changes after subtracting each scanner model's ``bias`` from its samples."""
    run_biases = runs.join(biases, "scanner_model").select("run_id", "bias")
    points = aggregate_point_signals(
        samples.join(run_biases, "run_id", "left"),
        corrected_signal="max(signal_avg - coalesce(bias, 0))",
    )
    area_type_cols = alias_columns(
        area_type=area_type(col("best_signal"), thresholds),
        corrected_type=area_type(col("corrected_signal"), thresholds),
    )
    return points.select(
        *POINT_KEY, "best_signal", "corrected_signal", *area_type_cols
    ).where("area_type != corrected_type")
