"""Tests that sharding with sampled range boundaries matches a global sort."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from floorwave.llm import queries
from floorwave.llm.sharding import assign_shards, write_shards
from floorwave.llm.tables import read_corpus
from floorwave.runtime import default_settings
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted

RANDOM = Random(14)
CASES = {
    "skewed sizes": [
        (f"k{number}", int(RANDOM.paretovariate(1.1) * 10)) for number in range(3000)
    ],
    "one hot key": [("hot", 9)] * 1000 + [(f"é{number}", 9) for number in range(2000)],
    "nulls and a giant": [
        (None, 5),
        (None, None),
        ("", 0),
        ("a", -3),
        ('"\\', 10**12),
        ("z", 7),
        ("z", 7),
    ],
    "one row": [("a", 1)],
    "no row": [],
}


def expected_shards(rows: list[tuple], num_shards: int) -> list[tuple]:
    """Return each row with its expected shard and slot appended. The last value of each input row is its size."""
    total_size = sum(max(row[-1] or 1, 1) for row in rows)
    offset = 0
    next_slot = Counter()
    assignments = []
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        size = max(row[-1] or 1, 1)
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((*row, shard, next_slot[shard]))
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    return assignments


@pytest.mark.parametrize("case", CASES)
def test_shards_match_global_sort(spark, case):
    records_df = with_conflicting_columns(
        spark.createDataFrame(CASES[case], "key string, size long"), "slot", "task"
    )
    sharded_df = assign_shards(records_df, ["key"], "size", 7)
    assert_rows_equal(
        sharded_df.select("key", "size", "shard", "slot"),
        expected_shards(CASES[case], 7),
    )


def test_small_duplicate_rows_in_one_shard_are_spread_across_partitions(spark):
    records_df = spark.range(9000).selectExpr(
        "if(id < 6000, 0, id) AS key", "if(id < 6000, 1, 1000) AS size"
    )
    partition_counts_df = (
        assign_shards(records_df, ["key"], "size", 2)
        .groupBy(spark_partition_id())
        .agg(F.count("slot"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < 3500


def test_slots_stay_contiguous_when_input_partitioning_changes_between_passes(spark):
    rows = CASES["one hot key"]
    sharded_df = assign_shards(
        spark.createDataFrame(rows, "key string, size long"), ["key"], "size", 7
    )
    with default_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert_rows_equal(sharded_df, expected_shards(rows, 7))


def test_written_shards_preserve_slot_order(spark, tmp_path):
    rows = [
        (doc_id, random_text(RANDOM, RANDOM.randint(0, 50))) for doc_id in range(500)
    ]
    write_shards(
        assign_shards(
            make_documents_df(spark, rows), ["doc_id"], octet_length("text"), 3
        ),
        str(tmp_path / "out"),
    )
    written_rows = [
        row
        for file in sorted(tmp_path.glob("out/shard=*/part-*"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["doc_id"], row["text"]) for row in written_rows] == rows


def test_job_balances_shard_sizes_on_sample_corpus(spark, data_dir):
    texts = collect_sorted(read_corpus(spark, data_dir, "documents"), "doc_id", "text")
    manifest = [
        (zlib.crc32(text.encode()), doc_id, len(text.encode()) + 8)
        for doc_id, text in texts
    ]
    sharded_df = queries.balanced_shards(spark, data_dir)
    assert sharded_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert_rows_equal(
        sharded_df.select("text_crc32", "doc_id", "size", "shard", "slot"),
        expected_shards(manifest, 24),
    )
    shard_sizes = [
        size for _, size in collect_sorted(sharded_df.groupBy("shard").sum("size"))
    ]
    assert len(shard_sizes) == 24 and max(
        abs(size - sum(shard_sizes) / 24) for size in shard_sizes
    ) <= max(row[2] for row in manifest)
