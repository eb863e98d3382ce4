"""Tests for optimal length bucketing and batching within a token budget."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from floorwave.llm.packing import (
    assign_bucketed_batches,
    find_optimal_widths,
    build_padded_batches,
    plan_batches,
)
from floorwave.llm.tokens import load_encoding, tokenise_documents
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import group_by_prefix, collect_sorted

SEQUENCE_SCHEMA = "doc_id long, piece int, n_tokens int"


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_widths_minimise_padding(histogram, num_buckets):
    def count_padded_tokens(widths) -> int:
        return sum(
            count * min(width for width in widths if width >= length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*subset, max_length)
        for size in range(num_buckets)
        for subset in combinations(shorter_lengths, size)
    ]
    widths = find_optimal_widths(histogram, num_buckets)
    assert len(widths) <= num_buckets and count_padded_tokens(widths) == min(
        map(count_padded_tokens, candidates)
    )


def test_batches_are_full_and_within_budget_with_skewed_lengths_and_duplicate_rows(
    spark, many_partitions
):
    rng = Random(3)
    rows = (
        [(doc_id, 0, rng.randint(1, 100)) for doc_id in range(900)]
        + [(None, 0, 17)] * 500
        + [(1, 1, None)]
    )
    sequences_df = spark.createDataFrame(rows, SEQUENCE_SCHEMA)
    batched_df = assign_bucketed_batches(
        with_conflicting_columns(sequences_df, "length", "slot"),
        buckets=4,
        token_budget=400,
    )
    assert Counter(
        collect_sorted(batched_df, "doc_id", "piece", "n_tokens")
    ) == Counter(rows)

    batches = group_by_prefix(
        collect_sorted(
            batched_df, "batch_id", "bucket", "padded_length", "slot", "n_tokens"
        ),
        3,
    )
    widths = find_optimal_widths(Counter(row[2] or 0 for row in rows), 4)
    assert [batch_id for batch_id, *_ in batches] == list(range(len(batches)))
    last_batch_by_bucket = {bucket: batch_id for batch_id, bucket, _ in batches}
    for (batch_id, bucket, width), batch_rows in batches.items():
        assert [slot for slot, _ in batch_rows] == list(
            range(len(batch_rows))
        ) and width == widths[bucket]
        assert len(batch_rows) == 400 // width or (
            len(batch_rows) < 400 // width and batch_id == last_batch_by_bucket[bucket]
        )
        assert all(
            width
            == min(candidate for candidate in widths if candidate >= (length or 0))
            for _, length in batch_rows
        )
    rebatched_df = assign_bucketed_batches(
        sequences_df.repartition(5), buckets=4, token_budget=400
    )
    assert collect_sorted(rebatched_df) == collect_sorted(
        batched_df, *rebatched_df.columns
    )


def test_padded_batches_decode_to_original_texts(spark):
    encoding = load_encoding()
    texts = {
        1: None,
        2: "",
        3: "<|endoftext|> 漢字 🙂",
        4: random_text(Random(4), 5000),
        5: "x" + " " * 1_200_000 + "y",
    }
    sequences_df = tokenise_documents(
        make_documents_df(spark, texts.items()), encoding, 512
    )
    batched_df = assign_bucketed_batches(sequences_df, token_budget=2048)
    source_by_slot = {
        row[:2]: row[2:]
        for row in collect_sorted(
            batched_df, "batch_id", "slot", "doc_id", "first_token"
        )
    }
    sequences = []
    for batch_id, width, doc_ids, lengths, input_ids in collect_sorted(
        build_padded_batches(batched_df, -1)
    ):
        for slot, (doc_id, length, token_ids) in enumerate(
            zip(doc_ids, lengths, input_ids)
        ):
            assert (
                token_ids[length:] == [-1] * (width - length)
                and source_by_slot[batch_id, slot][0] == doc_id
            )
            sequences.append((*source_by_slot[batch_id, slot], token_ids[:length]))
    decoded = {
        doc_id: encoding.decode(
            [token for _, token_ids in doc_sequences for token in token_ids]
        )
        for (doc_id,), doc_sequences in group_by_prefix(sorted(sequences), 1).items()
    }
    assert decoded == {
        doc_id: f"{text or ''}<|endoftext|>" for doc_id, text in texts.items()
    }


def test_empty_table_and_sequence_exceeding_budget(spark):
    assert plan_batches(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="longer than the budget"):
        assign_bucketed_batches(
            spark.createDataFrame([(1, 0, 11)], SEQUENCE_SCHEMA), token_budget=10
        )
