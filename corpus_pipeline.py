"""Five-stage pipeline that turns raw documents into a training batch plan.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
return the ``documents`` schema; extra input columns are ignored. Every stage handles nulls, duplicate rows
and empty input.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from floorwave.cli import main
from floorwave.llm.decontamination import find_contamination, remove_contamination
from floorwave.llm.language_id import identify_languages, train_language_model
from floorwave.llm.line_dedup import remove_repeated_chunks
from floorwave.llm.near_dedup import drop_near_duplicates
from floorwave.llm.packing import plan_batches, token_batches
from floorwave.llm.tables import get_column_names, held_out, read_corpus
from floorwave.runtime import resolve_output_dir, release_staged_tables, stage_table
from floorwave.sources.files import FileTree

_LOG = logging.getLogger(__name__)
_COLUMNS = get_column_names("documents")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters."""
    model = train_language_model(docs.where(~held_out()))
    return (
        identify_languages(docs.select(_COLUMNS), model)
        .where("NOT rejected")
        .select(_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that appear earlier in the corpus, and drop documents with no other content."""
    deduplicated_df = remove_repeated_chunks(docs.select(_COLUMNS)).where(
        "n_removed = 0 OR n_removed < n_chunks"
    )
    return _recompute_char_counts(deduplicated_df, col("n_removed") > 0)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match ``benchmark`` items, and drop documents that are mostly contaminated."""
    contamination_df = find_contamination(
        docs.select(_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )
    return _recompute_char_counts(
        remove_contamination(contamination_df), col("n_hit") > 0
    )


def batch_by_length(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence of each document, with its length bucket, batch and slot."""
    return plan_batches(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_df = docs
        docs = stage_table(stage_fn(spark, docs, sf_dir))
        release_staged_tables(previous_df)
    return docs


def export(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Like :func:`run`, but save every stage's output and return padded token batches for training.

    Tables are written to ``<output>/<stage>/attempt-N`` and ``<output>/batches/attempt-N``. A rerun resumes
    after the last completed table, so use a new output directory if the corpus changes.
    """
    folder = resolve_output_dir(spark, output)
    docs = read_corpus(spark, sf_dir, "documents")
    tables = {}
    for name, stage_fn in STAGES:
        docs = tables[name] = _load_or_build_table(
            spark, f"{folder}/{name}", partial(stage_fn, spark, docs, sf_dir)
        )
    return _load_or_build_table(
        spark, f"{folder}/batches", partial(token_batches, tables["decontamination"])
    )


def _load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed attempt in ``folder``, building it if needed. Failed attempts are ignored, not deleted."""
    attempts = FileTree(spark, folder)
    if not attempts.find("attempt-*/_FINISHED"):
        attempt = f"attempt-{len(attempts.find('attempt-*'))}"
        build().write.parquet(f"{folder}/{attempt}")
        attempts.mark(f"{attempt}/_FINISHED")
    path = (
        f"{folder}/{attempts.find('attempt-*/_FINISHED')[0].removesuffix('/_FINISHED')}"
    )
    df = spark.read.parquet(path)
    _LOG.info("%s holds %d rows.", path, df.count())
    return df


def _recompute_char_counts(docs: DataFrame, is_modified: Column) -> DataFrame:
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(_COLUMNS)


if __name__ == "__main__":
    main(jobs={"run": run, "export": export})
