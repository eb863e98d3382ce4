"""Parsing, comparing, rounding and formatting numeric measurements."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    format_string,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    replace,
)

# A signed decimal number with an optional exponent and surrounding whitespace. Spark's cast alone would also
# accept strings such as "78d", "0x4p1" and "nan".
DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Up to this magnitude, a value scaled by 1e9 stays within the exact integer range of a double.
_MAX_SCALABLE_VALUE = 9e6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. The input is evaluated only once."""
    return nanvl(value % math.inf, lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a string as a finite decimal number, or return null if it is invalid."""
    return finite_or_null(regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double"))


def parse_percent(text: Column) -> Column:
    """Parse a signal such as ``78%`` as a number, or return null if it is invalid. The range is not validated."""
    return parse_decimal(replace(text, lit("%")))


def bigint_or_null(col_name: str) -> Column:
    """Cast a floating-point column to bigint, returning null for fractional or out-of-range values."""
    return expr(
        f"if({col_name} = rint({col_name}) AND {col_name} < pow(2, 63), try_cast({col_name} AS bigint), NULL)"
    )


def round_for_comparison(col_name: str) -> Column:
    """Round a computed column to nine decimal places so that summation order does not affect comparisons."""
    return expr(
        f"if(abs({col_name}) < {_MAX_SCALABLE_VALUE}, rint({col_name} * 1e9) / 1e9, {col_name})"
    )


def round_two_decimals(col_name: str) -> Column:
    """Round a column to two decimal places using half-even rounding.

    The value is first rounded to nine places, so 2.675 counts as a tie even though no double equals it exactly.
    """
    rounded_sql = f"rint(rint({col_name} * 1e9) / 1e7) / 100 + 0"
    return expr(
        f"if(abs({col_name}) < {_MAX_SCALABLE_VALUE}, {rounded_sql}, bround({col_name}, 2))"
    )


def format_decimal(value: Column | str) -> Column:
    """Format a rounded value with one or two decimal places: 70.0, 70.5, 70.25."""
    return regexp_replace(format_string("%.2f", value), "0$", "")


def format_integer(value: Column) -> Column:
    """Truncate a value toward zero and format it as an integer of any magnitude."""
    return format_string("%.0f", value - value % 1)
