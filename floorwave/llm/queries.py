"""Jobs that apply each corpus operator to a full table, given a Spark session and a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from floorwave.llm import multi_index
from floorwave.llm.decontamination import find_contamination
from floorwave.llm.language_id import identify_languages, train_language_model
from floorwave.llm.licence_catalogue import build_licence_catalogue
from floorwave.llm.licences import scan_licences
from floorwave.llm.line_dedup import remove_repeated_chunks
from floorwave.llm.near_dedup import cluster_near_duplicates
from floorwave.llm.packing import plan_batches
from floorwave.llm.quality import score_quality, train_quality_model
from floorwave.llm.sharding import assign_shards
from floorwave.llm.tables import held_out, read_corpus
from floorwave.runtime import alias_columns

_LOG = logging.getLogger(__name__)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines from each document that already appear earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def length_bucketed_batches(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Assign a batch and slot to every token sequence in the documents."""
    return plan_batches(_read_texts(spark, data_dir), vocabulary=vocabulary)


def quality_scores(
    spark: SparkSession, data_dir: str, *, sample_rows: int = 10_000
) -> DataFrame:
    """Score document quality, training on positive labels outside the held-out set. Scores >= 0.7 are positive."""
    docs = _read_texts(spark, data_dir)
    train_docs = docs.where(~held_out())
    positive_labels = read_corpus(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~held_out()
    )
    # Limit the IDs to the training sample size first so they can be broadcast, which avoids shuffling the texts.
    sampled_ids = (
        positive_labels.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )
    trusted = train_docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
    model = train_quality_model(trusted, train_docs, sample_rows=sample_rows)
    _LOG.info("An estimated %.1f%% of the documents are good.", 100 * model.prior)
    columns = alias_columns(
        held_out=held_out(), score="score", predicted="CAST(score >= 0.7D AS int)"
    )
    return score_quality(docs, model).select("doc_id", *columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and summarise the matching items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    columns = alias_columns(
        n_items="CAST(size(item_ids) AS bigint)",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return contamination.select("doc_id", "n_words", "n_hit", *columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's minimum ID."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Assign documents to shards of similar byte size. Sort keys start with a checksum to co-locate duplicates."""
    content = coalesce("text", lit("")).cast("binary")
    columns = alias_columns(
        size=octet_length(content).cast("bigint") + 8,
        text_crc32=crc32(content),
        law=lit("bytes"),
    )
    manifest = _read_texts(spark, data_dir).select("doc_id", *columns)
    assignments = assign_shards(manifest, ["text_crc32", "doc_id"], "size", shards)
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose ID is divisible by 100, excluding self-matches."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = multi_index.build_index(embeddings)
    queries = embeddings.where("vec_id % 100 = 0")
    budget, recall = multi_index.calibrate_budget(index, queries, count)
    _LOG.info(
        "Reranking %d of %d entries gives a recall of %.3f.", budget, index.size, recall
    )
    return multi_index.search(index, queries, count, budget)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the held-out set."""
    model = train_language_model(
        read_corpus(spark, data_dir, "documents").where(~held_out())
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences that it matches in full or contains."""
    return scan_licences(_read_texts(spark, data_dir), build_licence_catalogue(spark))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
