"""Corpus table schemas and readers. Each table is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of a corpus table."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of a corpus table, preserving the data types stored in its files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        *get_column_names(table_name)
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from all training. Null IDs are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
