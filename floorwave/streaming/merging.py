"""Strategies for merging a batch into a persisted table. Each is idempotent for a given batch ID."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from floorwave.runtime import materialize, alias_columns
from floorwave.sources.keyed_table import KeyedTable


def merge_aggregates(
    table: KeyedTable, batch_id: str, rows: DataFrame, **aggregates: Column | str
) -> DataFrame:
    """Aggregate ``rows``, which use the table's columns, with the existing rows by key; return the upserted rows."""
    if batch_id in table.batches():
        return table.changes(batch_id)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(*alias_columns(**aggregates))

    merged_df = aggregate_by_key(rows)
    if table.batches():
        merged_df = materialize(merged_df)
        merged_df = aggregate_by_key(
            merged_df.unionByName(table.lookup(merged_df, table.key))
        )
    return table.commit(batch_id, merged_df)


def process_unseen_rows(
    seen_table: KeyedTable,
    batch_id: str,
    rows: DataFrame,
    process_rows: Callable[[DataFrame], object],
) -> None:
    """Deduplicate ``rows`` against earlier batches and pass the new ones to ``process_rows``.

    ``rows`` must already be distinct. New rows are recorded in ``seen_table`` only after processing succeeds.
    """
    if batch_id not in seen_table.batches():
        rows = materialize(rows)
        unseen_df = rows.join(
            seen_table.lookup(rows, seen_table.key), seen_table.key, "left_anti"
        )
        process_rows(unseen_df)
        seen_table.commit(batch_id, unseen_df)
