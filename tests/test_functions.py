"""Edge cases for column expressions."""

import math
import re
from decimal import Decimal

import pytest
import regex
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct

from floorwave.functions import coverage, geometry, numbers, text
from floorwave.settings import Thresholds

VALUE_COLUMN = "value"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        expression: Column, values, data_type: str = "double"
    ) -> list:
        df = spark.createDataFrame(
            [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_parse_percent(evaluate):
    valid = {
        "78%": 78,
        " 78 % ": 78,
        "+78%%": 78,
        "7.8e1": 78,
        "5.": 5,
        ".5": 0.5,
        "-178%": -178,
        "\N{NBSP}7\t": 7,
    }
    invalid = [
        None,
        "",
        "%",
        ".",
        "n/a",
        "78d",
        "nan",
        "inf",
        "1e999",
        "7 8",
        "7,5",
        "0x4e",
        "1_0",
        "７",
        "-67 dBm",
    ]
    parsed = evaluate(
        numbers.parse_percent(col(VALUE_COLUMN)), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_bigint_or_null_rejects_fractions_and_overflow(evaluate):
    assert evaluate(
        numbers.bigint_or_null(VALUE_COLUMN), [5.0, -0.0, 5e1, 2.5, 1e30, 2.0**63]
    ) == [5, 0, 50, None, None, None]


def test_finite_or_null_rejects_nan_and_infinity(evaluate):
    assert evaluate(
        numbers.finite_or_null(col(VALUE_COLUMN)),
        [1e308, math.nan, math.inf, -math.inf, None],
    ) == [1e308, *[None] * 4]


def test_round_two_decimals_rounds_half_to_even(evaluate):
    decimals = [
        Decimal(thousandths) / 1000 for thousandths in range(-3000, 101_000, 5)
    ] + [Decimal("12345678.125")]
    assert evaluate(numbers.round_two_decimals(VALUE_COLUMN), map(float, decimals)) == [
        float(round(value, 2)) for value in decimals
    ]
    assert evaluate(
        numbers.round_two_decimals(VALUE_COLUMN),
        [2.675000002, 2.674999998, 1e300, None],
    ) == [2.68, 2.67, 1e300, None]


def test_formatting_avoids_negative_zero_and_scientific_notation(evaluate):
    formatted = evaluate(
        numbers.format_decimal(numbers.round_two_decimals(VALUE_COLUMN)),
        [70.0, 70.5, 70.25, -0.001, 2e7],
    )
    assert formatted == ["70.0", "70.5", "70.25", "0.0", "20000000.0"]
    labels = evaluate(
        text.point_label(col(VALUE_COLUMN), -col(VALUE_COLUMN)), [2.75, 0.5, 0.0, 1e19]
    )
    assert labels == ["(2,-2)", "(0,0)", "(0,0)", f"({10**19},-{10**19})"]


def test_threshold_values_fall_in_the_better_class(evaluate):
    signals = [90.0, 89.99, 75.0, 60.0, 59.99, 40.0, 39.99, -5.0]
    levels = ["Excellent", "Good", "Good", "Fair", "Weak", "Weak", "Poor", "Poor"]
    assert evaluate(coverage.coverage_level(col(VALUE_COLUMN)), signals) == levels
    area_types = ["Normal", "Weak Coverage", "Weak Coverage", "Blind Spot", "Unheard"]
    assert (
        evaluate(
            coverage.area_type(col(VALUE_COLUMN)), [60.0, 59.99, 40.0, 39.99, None]
        )
        == area_types
    )
    assert evaluate(
        coverage.area_type(col(VALUE_COLUMN), Thresholds(weak=30, blind=50)),
        [45.0, 50.0],
    ) == ["Blind Spot", "Normal"]
    assert evaluate(
        coverage.is_unstable(VALUE_COLUMN), [8.0, 8 + 2e-15, 8.000000001, None]
    ) == [False, False, True, False]


def test_trim_uses_unicode_white_space(evaluate):
    assert set(text.WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )
    padded = [f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}", "\N{ZWSP}a\x1f"]
    assert evaluate(text.trim_white_space(VALUE_COLUMN), padded, "string") == [
        "a b",
        "\N{ZWSP}a\x1f",
    ]


def test_sanitise_filename(evaluate):
    assert evaluate(
        text.sanitise_filename(VALUE_COLUMN),
        ["a:b", "咖啡 📶 x", "._-", "../up"],
        "string",
    ) == ["a-b", "-x", "._-", "..-up"]


def test_parse_csv_line(evaluate):
    long_field = 'a"' * 20_000
    fields_by_line = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",c': ['a,"b"', "c"],
        'a"b,"c"d"': ['a"b', 'cd"'],
        '"",x\\,"open,end': ["", "x\\", "open,end"],
        '"' + re.sub('"', '""', long_field) + '"': [long_field],
    }
    assert evaluate(
        text.parse_csv_line(col(VALUE_COLUMN)), fields_by_line, "string"
    ) == list(fields_by_line.values())


def test_serpentine_route_wraps_around_and_is_invertible(evaluate):
    def evaluate_route(width: int, height: int, steps) -> list[tuple]:
        x, y, lap = geometry.route_position(col(VALUE_COLUMN), lit(width), lit(height))
        return list(
            map(
                tuple,
                evaluate(
                    struct(
                        x, y, lap, geometry.route_step(x, y, lit(width), lit(height))
                    ),
                    steps,
                    "long",
                ),
            )
        )

    assert evaluate_route(5, 5, [0, 4, 5, 9, 24, 25]) == [
        (1, 1, 1, 0),
        (5, 1, 1, 4),
        (5, 2, 1, 5),
        (1, 2, 1, 9),
        (5, 5, 1, 24),
        (1, 1, 2, 0),
    ]
    assert evaluate_route(2**31 - 1, 2**31 - 1, [2**31]) == [(2**31 - 2, 2, 1, 2**31)]
    assert (
        evaluate_route(0, 5, [3])
        == evaluate_route(-2, -2, [3])
        == [(None, None, None, None)]
    )
