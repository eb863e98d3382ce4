"""Proximity joins and self-joins implemented as equi-joins, so their cost scales with output size.

Both scan their input once to detect skewed keys, so the input should be cheap to recompute.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from floorwave.functions.geometry import distance, grid_cell
from floorwave.runtime import HASH_COLUMN, join_hot, alias_columns, spread
from floorwave.settings import Keys

# Keys with more rows than this are treated as skewed and salted into blocks of about this size.
BLOCK_ROWS = 256


def join_nearby(
    centres_df: DataFrame,
    points_df: DataFrame,
    group_cols: Keys,
    reach: float,
    square: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Join each centre to the points in the same group that lie within distance ``reach`` of its x, y.

    The matched point's coordinates are returned as ``near_x``, ``near_y``. With ``square``, the limit applies
    per axis (Chebyshev distance) instead of to the Euclidean distance. The join key includes the grid cell,
    so a floor of any size is distributed across the cluster.
    """
    # Cells are slightly wider than twice the search radius, so a row's matches span at most two cells per axis.
    cell_size = reach * 2.000001
    cell_cols = {f"_cell_{axis}": grid_cell(col(axis), cell_size) for axis in "xy"}
    neighbours_df = points_df.withColumnsRenamed({"x": "near_x", "y": "near_y"})
    for cell_col, axis in zip(cell_cols, "xy"):
        first_cell = grid_cell(col(f"near_{axis}") - cell_size / 2, cell_size)
        neighbours_df = neighbours_df.withColumn(
            cell_col, explode(array(first_cell, first_cell + 1))
        )
    pair_distance = (
        expr("greatest(abs(x - near_x), abs(y - near_y))")
        if square
        else distance("x", "y", "near_x", "near_y")
    )
    candidates_df = _join_salted(
        centres_df.withColumns(cell_cols),
        neighbours_df,
        [*group_cols, *cell_cols],
        block_rows,
    )
    return candidates_df.where(pair_distance <= reach).drop(*cell_cols)


def self_join_pairs(
    df: DataFrame, join_keys: Keys, member_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Self-join on ``join_keys``, returning each pair once with the smaller ``member_col`` first.

    Non-key columns get the suffixes ``_a`` and ``_b``. Use this only when the pairs themselves are the
    required output.
    """
    value_cols = [name for name in df.columns if name not in join_keys]
    left_df, right_df = (
        df.withColumnsRenamed({name: f"{name}_{suffix}" for name in value_cols})
        for suffix in "ab"
    )
    return _join_salted(left_df, right_df, join_keys, block_rows).where(
        f"{member_col}_a < {member_col}_b"
    )


def _join_salted(
    left_df: DataFrame, right_df: DataFrame, join_keys: Keys, block_rows: int
) -> DataFrame:
    """Run a many-to-many join at full parallelism, however small its inputs appear.

    For each skewed key, the left rows are salted by hash and the right rows are replicated for every salt
    value, so no single task produces all of that key's matches.
    """
    skewed_keys_df = (
        left_df.groupBy(*join_keys)
        .agg(*alias_columns(_blocks=f"ceil(count(*) / {block_rows})"))
        .where("_blocks > 1")
    )
    if not skewed_keys_df.isEmpty():
        num_salts = coalesce("_blocks", lit(1))
        salt = pmod(xxhash64(*left_df.columns), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        left_df = join_hot(left_df, skewed_keys_df, join_keys, "left").select(
            *left_df.columns, salt.alias("_block")
        )
        right_df = join_hot(right_df, skewed_keys_df, join_keys, "left").select(
            *right_df.columns, all_salts.alias("_block")
        )
        join_keys = [*join_keys, "_block"]
    left_df, right_df = (
        df.withColumn(HASH_COLUMN, xxhash64(*join_keys)) for df in (left_df, right_df)
    )
    return (
        spread(left_df, HASH_COLUMN, *join_keys)
        .hint("merge")
        .join(right_df, [HASH_COLUMN, *join_keys])
        .drop(HASH_COLUMN, "_block")
    )
