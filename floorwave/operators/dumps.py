"""Parse the scan tool's text output into one record per access point.

Each dump is split on its BSSID lines and, separately, on its SSID lines. Zipping the two results assigns
an SSID to each record within a single row, with no window function or Python UDF. Resent dumps are exact
duplicates; they are deduplicated after parsing so that only records are shuffled, not the raw text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    arrays_zip,
    col,
    concat_ws,
    element_at,
    expr,
    flatten,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from floorwave.functions.numbers import parse_percent
from floorwave.functions.text import null_if_empty
from floorwave.operators.scans import aggregate_scans
from floorwave.runtime import (
    alias_columns,
    repartition_if_small,
    with_columns_no_pushdown,
)
from floorwave.settings import VISIT_KEY

# Horizontal whitespace only; line terminators are matched by \v.
_WHITESPACE_PATTERN = r"[\t\p{Zs}]"
_TRIMMED_VALUE_PATTERN = rf"{_WHITESPACE_PATTERN}*+(\V*[^\v\t\p{{Zs}}]|)"

# Line labels as the scan tool prints them in English and in Chinese.
LABEL_PATTERNS = {
    "ssid": f"SSID{_WHITESPACE_PATTERN}+[0-9]+",
    "bssid": f"BSSID{_WHITESPACE_PATTERN}+[0-9]+",
    "signal_text": "Signal|信号",
    "channel": "Channel|信道|频道|信道号",
    "radio_type": "Radio type|无线电类型",
}
_DETAIL_FIELDS = ("signal_text", "channel", "radio_type")

# Source column of a record's SSID for each attribution mode.
_SSID_COLUMN_BY_ATTRIBUTION = {"own": "own_ssid", "carry": "carried_ssid"}


def parse_dumps(dumps: DataFrame, attribution: str = "own") -> DataFrame:
    """Return one row per BSSID line with a non-empty BSSID and SSID, keeping the dump's other columns.

    ``entry_no`` numbers all BSSID lines in a dump. Signal, channel and radio type come from the last
    matching lines before the next BSSID line and are not validated. With ``attribution="own"`` a record
    takes the preceding SSID line. ``"carry"`` reproduces older scanners, which assigned the SSID only on
    reaching the next BSSID line and so attributed each network's last access point to the following
    network; ``own_ssid`` then holds the correct SSID.
    """
    if attribution not in _SSID_COLUMN_BY_ATTRIBUTION:
        raise ValueError(f"attribution must be 'own' or 'carry', not {attribution!r}")
    passthrough_cols = [name for name in dumps.columns if name != "dump_text"]
    audit_cols = (
        alias_columns(own_ssid=null_if_empty("own_ssid"))
        if attribution == "carry"
        else []
    )
    return (
        _explode_bssid_entries(dumps)
        .select(
            *passthrough_cols,
            "entry_no",
            *alias_columns(ssid=_SSID_COLUMN_BY_ATTRIBUTION[attribution]),
            "bssid",
            *_DETAIL_FIELDS,
            *audit_cols,
        )
        .where("ssid != '' AND bssid != ''")
        .distinct()
    )


def parse_dump_readings(dumps: DataFrame) -> DataFrame:
    """Parse each BSSID line into a typed row, with a placeholder row for each dump that has none.

    ``is_record`` flags rows with both an SSID and a BSSID. ``signal`` is null unless the row is a record
    with a parseable signal. Samples and capture logs are both derived from this single pass over the text.
    """
    is_record = expr("coalesce(own_ssid != '' AND bssid != '', false)")
    entries = with_columns_no_pushdown(
        _explode_bssid_entries(dumps),
        signal=when(is_record, parse_percent(col("signal_text"))),
    )
    return entries.select(
        *VISIT_KEY,
        "scan_no",
        "dump_id",
        "entry_no",
        *alias_columns(is_record=is_record, ssid="own_ssid"),
        "bssid",
        "signal",
        *alias_columns(
            channel=null_if_empty("channel"), radio_type=null_if_empty("radio_type")
        ),
    ).distinct()


def aggregate_dump_readings(readings: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`parse_dump_readings` to one sample per visit and access point."""
    return aggregate_scans(
        readings.where("signal IS NOT NULL"), order=["dump_id", "entry_no"]
    )


def build_scan_log(readings: DataFrame) -> DataFrame:
    """Count the records per dump in the output of :func:`parse_dump_readings`."""
    return readings.groupBy(*VISIT_KEY, "scan_no", "dump_id").agg(
        *alias_columns(record_count="count_if(is_record)")
    )


def build_capture_log(readings: DataFrame) -> DataFrame:
    """Summarize each visit: scan counts, record counts in scan order, and the number of resulting samples."""
    scans_by_visit = build_scan_log(readings).groupBy(*VISIT_KEY)
    scan_stats = scans_by_visit.agg(
        *alias_columns(
            scans="count(*)",
            empty_scans="count_if(record_count = 0)",
            record_count="sum(record_count)",
            records_per_scan="sort_array(collect_list(struct(scan_no, dump_id, record_count))).record_count",
        )
    )
    readings_by_visit = readings.where("signal IS NOT NULL").groupBy(*VISIT_KEY)
    sample_counts = readings_by_visit.agg(
        *alias_columns(logged_rows="count(DISTINCT ssid, bssid)")
    )
    return scan_stats.join(sample_counts, list(VISIT_KEY), "left").fillna(
        0, ["logged_rows"]
    )


def count_records(dump_text: Column) -> Column:
    """Count the records in a dump without parsing their fields."""
    nonempty_bssid_pattern = lit(
        rf"{_label_prefix_pattern('bssid')}{_WHITESPACE_PATTERN}*+\V"
    )

    def add_record_count(acc: Column, ssid_segment: Column) -> Column:
        return acc + when(
            _extract_value(ssid_segment) != "",
            regexp_count(ssid_segment, nonempty_bssid_pattern),
        ).otherwise(0)

    return aggregate(
        _split_on_label(dump_text, "ssid"), lit(0).cast("bigint"), add_record_count
    )


def _explode_bssid_entries(dumps: DataFrame) -> DataFrame:
    """Explode dumps to one row per BSSID line; a dump with none keeps one row of nulls with ``entry_no`` 0."""
    text = col("dump_text")
    bssid_pattern = lit(_label_prefix_pattern("bssid"))
    ssid_arrays = transform(
        "_networks",
        lambda segment: array_repeat(
            _extract_value(segment), regexp_count(segment, bssid_pattern)
        ),
    )
    # Segment 0 is the text before the first BSSID line. The current SSID at the start of a segment is the
    # one at the end of the previous segment, so own_ssid is carried_ssid shifted by one.
    zipped_segments = arrays_zip(
        *alias_columns(
            _entry=_split_on_label(text, "bssid"),
            own_ssid="array_prepend(_names, '')",
            carried_ssid="_names",
        )
    )
    segments = (
        repartition_if_small(dumps, "dump_id")
        .withColumn("_networks", _split_on_label(text, "ssid"))
        .withColumn(
            "_names",
            array_append(
                flatten(ssid_arrays), _extract_value(element_at("_networks", -1))
            ),
        )
        .withColumn("_is_empty", size("_names") == 1)
        .select("*", posexplode(zipped_segments).alias("entry_no", "_piece"))
        .where("entry_no > 0 OR _is_empty")
        .select(
            *(name for name in dumps.columns if name != "dump_text"),
            "entry_no",
            "_piece.*",
        )
    )
    entry = when(col("entry_no") > 0, col("_entry"))
    detail_cols = {name: _extract_last_value(entry, name) for name in _DETAIL_FIELDS}
    return (
        with_columns_no_pushdown(segments, bssid=_extract_value(entry))
        .withColumns(detail_cols)
        .drop("_entry")
    )


def _label_prefix_pattern(label: str) -> str:
    return (
        rf"\v{_WHITESPACE_PATTERN}*+(?:{LABEL_PATTERNS[label]}){_WHITESPACE_PATTERN}*+:"
    )


def _split_on_label(text: Column, label: str) -> Column:
    """Split the text on each occurrence of a label. The first segment precedes all labels and has no value."""
    return split(concat_ws("\n", lit("\n"), text), _label_prefix_pattern(label))


def _extract_value(segment: Column) -> Column:
    return regexp_extract(segment, rf"\A{_TRIMMED_VALUE_PATTERN}", 1)


def _extract_last_value(segment: Column, label: str) -> Column:
    return try_element_at(
        regexp_extract_all(
            segment, lit(_label_prefix_pattern(label) + _TRIMMED_VALUE_PATTERN)
        ),
        lit(-1),
    )
