"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

from floorwave.settings import LATE_AFTER_SECONDS


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return trunc(
        date_from_unix_date(time_slot(timestamp, 24 * 3600).cast("int")), "month"
    )


def exceeds_time_gap(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is strictly more than ``seconds`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > seconds * 1_000_000


def arrived_late(seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Check whether a row was received more than ``seconds`` after it was captured."""
    return exceeds_time_gap("captured_at", "received_at", seconds)
