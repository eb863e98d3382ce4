"""Clip outliers so that a corrupt reading cannot dominate a model, without dropping its point."""

from pyspark.sql import DataFrame

from floorwave.runtime import join_hot, alias_columns
from floorwave.settings import Keys

# Full range of a signal in percent. Valid readings in the same group never differ by more than this.
FULL_SCALE = 100


def with_clipped_signal(
    df: DataFrame, group_cols: Keys, signal_col: str, full_scale: float = FULL_SCALE
) -> DataFrame:
    """Add ``tamed``: the signal clipped to within ``full_scale`` plus ten interquartile ranges of its group median."""
    max_deviation = f"({full_scale} + 10 * (quartiles[2] - quartiles[0]))"
    quartiles_df = df.groupBy(*group_cols).agg(
        *alias_columns(
            quartiles=f"percentile_approx({signal_col}, array(0.25, 0.5, 0.75))"
        )
    )
    clipped_signal = f"least(greatest({signal_col}, quartiles[1] - {max_deviation}), quartiles[1] + {max_deviation})"
    return join_hot(df, quartiles_df, group_cols).select(
        *df.columns, *alias_columns(tamed=clipped_signal)
    )
