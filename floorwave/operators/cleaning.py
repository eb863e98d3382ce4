"""Sample validation, filtering and data quality profiling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull

from floorwave.runtime import join_hot, alias_columns, stage_table
from floorwave.sources.tables import LOG_COLUMNS

REQUIRED_COLUMNS = ("x", "y", "ssid", "bssid", "signal_avg")

# SQL predicate templates, keyed by data type, that check a value is not missing.
_PRESENCE_CHECK_SQL = {
    "double": "abs({0}) < double('infinity')",
    "string": "{0} != ''",
    "bigint": "{0} IS NOT NULL",
}


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a position, SSID, BSSID and signal.

    NaN, infinities and empty strings in the other log columns become null. Nothing else changes: names
    are not trimmed or case-folded, signals are not range-checked and rows are not deduplicated.
    """
    optional_cols = [name for name in LOG_COLUMNS if name not in REQUIRED_COLUMNS]
    return normalize_missing_values(
        samples.where(" AND ".join(map(_is_present_sql, REQUIRED_COLUMNS))),
        optional_cols,
    )


def normalize_missing_values(
    samples: DataFrame, columns: Iterable[str] = LOG_COLUMNS
) -> DataFrame:
    """Replace NaN, infinities and empty strings with null in the given log columns."""
    return samples.withColumns(
        {name: expr(f"if({_is_present_sql(name)}, {name}, NULL)") for name in columns}
    )


def filter_by_network(
    samples: DataFrame, ssid: str | None, bssid: str | None = None
) -> DataFrame:
    """Filter samples by SSID and BSSID, skipping either filter if its value is None or empty."""
    if ssid:
        samples = samples.where(col("ssid") == ssid)
    return samples.where(col("bssid") == bssid) if bssid else samples


def filter_by_keys(samples: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``samples`` with ``keys`` on all columns of ``keys``.

    The distinct keys are staged first so that Spark knows their size and can broadcast them if they are small.
    """
    return join_hot(samples, stage_table(keys.distinct()), keys.columns, "left_semi")


def is_complete() -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return reduce(and_, map(isnotnull, REQUIRED_COLUMNS))


def profile_data_quality(raw_samples: DataFrame) -> DataFrame:
    """Count, per site, the rows that cleaning drops and the suspicious rows that it keeps.

    A row is counted under every check it fails. ``repeated_rows`` counts duplicates: valid rows beyond the
    first for each visit and access point.
    """
    metric_exprs = {
        "total_rows": "count(*)",
        "usable_rows": count_if(is_complete()),
        "no_position": "count_if(x IS NULL OR y IS NULL)",
        "no_name": "count_if(ssid IS NULL OR bssid IS NULL)",
        "no_signal": "count_if(signal_avg IS NULL)",
        "no_std": "count_if(signal_std IS NULL)",
        "out_of_range": "count_if(signal_avg < 0 OR signal_avg > 100)",
        "bad_bounds": "count_if(signal_min > signal_avg OR signal_max < signal_avg)",
        "bad_count": "count_if(scan_count IS NULL OR scan_count < 1)",
    }
    return (
        normalize_missing_values(raw_samples)
        .groupBy("site_id", "visit_id", "ssid", "bssid")
        .agg(*alias_columns(**metric_exprs))
        .groupBy("site_id")
        .agg(
            *alias_columns(
                **{name: f"sum({name})" for name in metric_exprs},
                repeated_rows="sum(greatest(usable_rows - 1, 0))",
            )
        )
    )


def _is_present_sql(name: str) -> str:
    return _PRESENCE_CHECK_SQL[LOG_COLUMNS[name]].format(name)
