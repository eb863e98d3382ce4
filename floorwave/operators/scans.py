"""Validation and deduplication of raw scan records, and aggregation of repeated scans into samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag, shiftright

from floorwave.functions.numbers import parse_percent, round_two_decimals
from floorwave.functions.text import null_if_empty, trim_white_space
from floorwave.functions.times import exceeds_time_gap, time_slot
from floorwave.runtime import (
    is_small_input,
    join_hot,
    materialize,
    alias_columns,
    spread,
    with_columns_no_pushdown,
)
from floorwave.settings import (
    ACCESS_POINT_KEY,
    SAMPLE_KEY,
    AP_POINT_KEY,
    VISIT_KEY,
    VISIT_GAP_SECONDS,
    Keys,
)

# Identifies a scanner position within a run. Used for records whose visit ids are unreliable.
STOP_KEY = ("site_id", "run_id", "x", "y")

# A block covers 1,024 consecutive record ids, so only duplicates can cause skew.
ID_BLOCK_BITS = 10
ID_BLOCK_SKEW_THRESHOLD = 100_000

_STATUS_SQL = """CASE
    WHEN coalesce(ssid, '') = '' THEN 'no_ssid'
    WHEN coalesce(bssid, '') = '' THEN 'no_bssid'
    WHEN signal IS NULL THEN 'bad_signal'
    ELSE 'valid' END"""


def validate_records(records: DataFrame) -> DataFrame:
    """Trim SSIDs and BSSIDs, parse ``signal``, and set ``status`` to ``valid`` or the first failed check."""
    normalised = with_columns_no_pushdown(
        records,
        ssid=trim_white_space("ssid"),
        bssid=trim_white_space("bssid"),
        signal=parse_percent(col("signal_text")),
    )
    return normalised.withColumn("status", expr(_STATUS_SQL))


def deduplicate_records(
    records: DataFrame, skew_threshold: int = ID_BLOCK_SKEW_THRESHOLD
) -> DataFrame:
    """Deduplicate records, storing the number of occurrences in ``copies``.

    Records are repartitioned by blocks of consecutive ids. This co-locates a visit's records, so the next
    aggregation can combine them before its shuffle. If a check on the ids alone finds a block with more than
    ``skew_threshold`` rows, which would overload a task, duplicates are combined map-side instead.
    """
    with_block = records.withColumn("_block", shiftright("record_id", ID_BLOCK_BITS))
    if (
        is_small_input(records)
        or with_block.groupBy("_block")
        .count()
        .where(col("count") > skew_threshold)
        .isEmpty()
    ):
        with_block = spread(with_block, "_block")
    return (
        with_block.groupBy(*with_block.columns)
        .agg(*alias_columns(copies="count(*)"))
        .drop("_block")
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and set ``outcome`` to ``valid`` or ``rejected``. Rejects also keep their raw SSID and BSSID."""
    deduplicated = deduplicate_records(records).select(
        "*", *alias_columns(raw_ssid="ssid", raw_bssid="bssid")
    )
    columns = {"outcome": expr("if(status = 'valid', 'valid', 'rejected')")}
    for name in "ssid", "bssid":
        columns |= {
            name: null_if_empty(name),
            f"raw_{name}": expr(f"if(status = 'valid', NULL, raw_{name})"),
        }
    return (
        validate_records(deduplicated)
        .withColumnRenamed("signal", "signal_value")
        .withColumns(columns)
    )


def get_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid records with their id, SSID, BSSID, ``signal`` and ``columns``. Nothing else is shuffled."""
    deduplicated = deduplicate_records(
        records.select("record_id", "ssid", "bssid", "signal_text", *columns)
    )
    return (
        validate_records(deduplicated)
        .where("status = 'valid'")
        .drop("status", "signal_text", "copies")
    )


def sample_agg_exprs(order: Keys) -> list[Column]:
    """Return the aggregates for one sample. Channel and radio type come from the first valid record by ``order``."""
    first_record_sql = f"min_by(struct(channel, radio_type), ({', '.join(order)}))"
    return alias_columns(
        signal_avg=round_two_decimals("avg(signal)"),
        signal_min=round_two_decimals("min(signal)"),
        signal_max=round_two_decimals("max(signal)"),
        signal_std=round_two_decimals("stddev_pop(signal)"),
        scan_count="count(*)",
        channel=f"{first_record_sql}.channel",
        radio_type=f"{first_record_sql}.radio_type",
    )


def aggregate_scans(
    valid_records: DataFrame, order: Keys = ("record_id",)
) -> DataFrame:
    """Aggregate valid records into one sample per visit and access point."""
    # This aggregation is sort-based, and sorting is fastest with a high-cardinality leading key.
    samples = valid_records.groupBy("visit_id", *AP_POINT_KEY).agg(
        *sample_agg_exprs(order)
    )
    return samples.select(*SAMPLE_KEY, *samples.drop(*SAMPLE_KEY).columns)


def aggregate_raw_records(records: DataFrame) -> DataFrame:
    """Deduplicate and validate raw records, then aggregate them into one sample per visit and access point."""
    return aggregate_scans(
        get_valid_records(records, *VISIT_KEY, "channel", "radio_type")
    )


def visit_sessions(
    records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each stop's records by capture time. A gap of more than ``gap_seconds`` starts a new visit.

    Records are pre-aggregated into time slots of ``gap_seconds``, which are too short to contain a session gap.
    The window then processes one row per slot, however many records a stationary scanner produces.
    """
    slot_key = [*STOP_KEY, "slot"]
    slot_ap_stats = materialize(
        get_valid_records(records, *STOP_KEY, "captured_at")
        .withColumn("slot", time_slot("captured_at", gap_seconds))
        .groupBy(*slot_key, "bssid")
        .agg(
            *alias_columns(
                first_at="min(captured_at)",
                last_at="max(captured_at)",
                records="count(*)",
                best="max(signal)",
            )
        )
    )
    time_range_aggs = alias_columns(first_at="min(first_at)", last_at="max(last_at)")
    stop_window = Window.partitionBy(*STOP_KEY).orderBy("slot")
    sessions = (
        slot_ap_stats.groupBy(*slot_key)
        .agg(*time_range_aggs)
        .withColumn(
            "after_pause",
            exceeds_time_gap(lag("last_at").over(stop_window), "first_at", gap_seconds),
        )
        .select(*slot_key, count_if("after_pause").over(stop_window).alias("session"))
    )
    return (
        join_hot(slot_ap_stats, sessions, slot_key)
        .groupBy(*STOP_KEY, "session")
        .agg(
            *time_range_aggs,
            *alias_columns(
                record_count="sum(records)",
                ap_count="count(DISTINCT bssid)",
                best_signal="max(best)",
            ),
        )
        .drop("session")
    )


def compute_dropout_rates(records: DataFrame) -> DataFrame:
    """Compute the fraction of scans that missed each access point, over the visits that detected it."""
    visit_key = ["site_id", "visit_id"]
    # Encode scan numbers as a bitmap of 64-bit words, so a plain aggregation gives their distinct count.
    ap_bitmaps = materialize(
        get_valid_records(records, *visit_key, "scan_no")
        .groupBy(
            *visit_key, "ssid", "bssid", *alias_columns(word="shiftright(scan_no, 6)")
        )
        .agg(
            *alias_columns(
                bits="bit_or(shiftleft(1L, scan_no & 63))",
                records="count(*)",
                signal_sum="sum(signal)",
            )
        )
    )
    visit_bitmaps = ap_bitmaps.groupBy(*visit_key, "word").agg(
        *alias_columns(bits="bit_or(bits)")
    )
    visit_scan_counts = visit_bitmaps.groupBy(*visit_key).agg(
        *alias_columns(visit_scans="sum(bit_count(bits))")
    )
    visit_ap_stats = ap_bitmaps.groupBy(*visit_key, "ssid", "bssid").agg(
        *alias_columns(
            scans="sum(bit_count(bits))",
            records="sum(records)",
            signal_sum="sum(signal_sum)",
        )
    )
    return (
        join_hot(visit_ap_stats, visit_scan_counts, visit_key)
        .groupBy(*ACCESS_POINT_KEY)
        .agg(
            *alias_columns(
                visits_heard="count(*)",
                scans_heard="sum(scans)",
                scans_possible="sum(visit_scans)",
                dropout_rate="sum(visit_scans - scans) / sum(visit_scans)",
                avg_signal="sum(signal_sum) / sum(records)",
            )
        )
    )
