"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi na ru te ko ma li nu".split(),
    "bb": "sch ber ung ein zt pf ach ö ge ü".split(),
    "cc": "eau oi que ré ç ai eux è ou é".split(),
}


def random_text(rng: Random, word_count: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_column: str = "doc_id",
    **extra_columns: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from rows of an id, a text and any ``extra_columns``."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus a few whose names are prone to collide or need quoting."""
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*names, "row", "_hash", "a.b"))
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
        if keyword in get_executed_plan(df)
    ]
