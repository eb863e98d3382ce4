"""Coverage classification for signals and survey points."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, when

from floorwave.functions.numbers import round_for_comparison
from floorwave.settings import DEFAULT_THRESHOLDS, Thresholds

# Minimum signal (percent) for each coverage level, best first.
LEVEL_LOWER_BOUNDS = {
    "Excellent": 90,
    "Good": 75,
    "Fair": 60,
    "Weak": 40,
    "Poor": float("-inf"),
}

# Area types, worst first.
AREA_TYPES = UNHEARD, BLIND_SPOT, WEAK_COVERAGE, NORMAL = (
    "Unheard",
    "Blind Spot",
    "Weak Coverage",
    "Normal",
)


def coverage_level(signal: Column) -> Column:
    """Return the coverage level of a sample. Lower bounds are inclusive."""
    return coalesce(
        *(
            when(signal >= lower_bound, level)
            for level, lower_bound in LEVEL_LOWER_BOUNDS.items()
        )
    )


def level_order(level: Column) -> Column:
    """Return the sort key of a coverage level, from 1 (best) to 5 (worst)."""
    return array_position(lit(list(LEVEL_LOWER_BOUNDS)), level)


def area_type(
    signal: Column,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    weak_label: str = WEAK_COVERAGE,
) -> Column:
    """Classify a point by its strongest signal. A null signal means the network was not detected."""
    return (
        when(signal.isNull(), UNHEARD)
        .when(signal < thresholds.blind, BLIND_SPOT)
        .when(signal < thresholds.weak, weak_label)
        .otherwise(NORMAL)
    )


def area_order(area: Column) -> Column:
    """Return the sort key of an area type, from 1 (worst) to 4 (normal coverage)."""
    return array_position(lit(list(AREA_TYPES)), area)


def is_unstable(
    deviation_col: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Check whether the mean deviation in ``deviation_col`` strictly exceeds the threshold; false if null."""
    return coalesce(round_for_comparison(deviation_col) > thresholds.std, lit(False))
