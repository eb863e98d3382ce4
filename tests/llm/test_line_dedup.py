"""Tests for content-defined chunking of lines and removal of duplicate chunks."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, xxhash64

from floorwave.llm import line_dedup, queries
from floorwave.llm.line_dedup import (
    chunk_spans,
    remove_repeated_chunks,
    rolling_hashes,
    split_lines,
)
from floorwave.llm.tables import read_corpus
from tests.llm.support import (
    assert_native_plan,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sum_plan_metric, collect_sorted


def random_lines(rng: Random, count: int) -> list[str]:
    return [random_text(rng, 6) for _ in range(count)]


def with_rolling_hashes(spark, texts: list[str]):
    lines_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", split_lines(col("text")).alias("lines")
    )
    return lines_df.withColumn("marks", rolling_hashes(col("lines")))


def split_into_chunks(lines: list[str], boundaries: set[int]) -> list[str]:
    return [
        "\n".join(lines[start:end])
        for start, end in pairwise(sorted({0, *boundaries, len(lines)}))
    ]


def get_chunks(spark, texts: list[str]) -> list[list[str]]:
    """Return the chunks of each text, treating every line window as a duplicate."""
    windows = expr(
        "filter(transform(marks, (mark, place) -> struct(place, mark)), one -> one.mark IS NOT NULL)"
    )
    rows = (
        with_rolling_hashes(spark, texts)
        .select("doc_id", "lines", chunk_spans(windows))
        .orderBy("doc_id")
        .collect()
    )
    return [
        split_into_chunks(lines, {boundary for span in spans for boundary in span})
        for _, lines, spans in rows
    ]


def brute_force_chunks(spark, texts: list[str]) -> list[list[str]]:
    rows = with_rolling_hashes(spark, texts).orderBy("doc_id").collect()
    chunks_by_doc = []
    hash_counts = Counter(
        window_hash
        for row in rows
        for window_hash in row.marks
        if window_hash is not None
    )
    for _, lines, hashes in rows:
        boundaries = set()
        for line_index, (prev_hash, curr_hash, next_hash) in enumerate(
            zip([None, *hashes], hashes, hashes[1:]), 1
        ):
            is_inside_repeat = (
                min(
                    hash_counts[prev_hash],
                    hash_counts[curr_hash],
                    hash_counts[next_hash],
                )
                > 1
            )
            if (
                hash_counts[curr_hash] < 2
                or is_inside_repeat
                and (
                    prev_hash > curr_hash < next_hash
                    or prev_hash == curr_hash == next_hash
                    and line_index % 2 == 0
                )
            ):
                boundaries.add(line_index)
        chunks_by_doc.append(split_into_chunks(lines, boundaries))
    return chunks_by_doc


def test_chunks_round_trip_and_have_at_least_two_lines(spark):
    regular_texts = [
        "\n".join(random_lines(Random(count), count)) for count in range(2, 40)
    ]
    edge_case_texts = [
        "",
        "\n",
        "one",
        "a\r\nb\r\n\r\nc\r\nd\n\n",
        "\n\n a\n \nb",
        "same\n" * 50,
    ]
    chunks_by_doc = get_chunks(spark, regular_texts + edge_case_texts)
    assert [
        "\n".join(chunks) for chunks in chunks_by_doc
    ] == regular_texts + edge_case_texts
    sizes = [
        chunk.count("\n") + 1
        for chunks in chunks_by_doc[: len(regular_texts)]
        for chunk in chunks
    ]
    assert min(sizes) == 2 and 2.7 < sum(sizes) / len(sizes) < 3.4


def test_interior_chunks_are_shift_invariant(spark):
    rng = Random(1)
    passage = random_lines(rng, 60)
    baseline, *shifted = get_chunks(
        spark,
        [
            "\n".join(random_lines(rng, n) + passage + random_lines(rng, n))
            for n in range(8)
        ],
    )
    assert all(set(baseline[2:-2]) <= set(chunks) for chunks in shifted)


@pytest.mark.parametrize("colliding", [False, True])
def test_matches_sequential_dedup_in_id_order_despite_fingerprint_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            line_dedup, "fingerprint", lambda chunk: xxhash64(chunk) % 2
        )
    rng = Random(2)
    passages = [random_lines(rng, count) for count in (2, 9, 25)]
    texts = [
        "\n".join(
            line
            for _ in range(3)
            for line in rng.choice([*passages, random_lines(rng, 4), [""]])
        )
        for _ in range(60)
    ]
    seen, expected = set(), []
    for doc_id, chunks in enumerate(brute_force_chunks(spark, texts)):
        retained_chunks = []
        for chunk in chunks:
            if chunk not in seen or "\n" not in chunk.strip():
                retained_chunks.append(chunk)
            seen.add(chunk)
        expected.append(
            (
                doc_id,
                "\n".join(retained_chunks),
                len(chunks),
                len(chunks) - len(retained_chunks),
            )
        )
    assert sum(row[3] for row in expected) > 100
    assert_rows_equal(
        remove_repeated_chunks(make_documents_df(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize("window", [2, 3])
def test_removes_entire_duplicate_passage_of_at_least_window_length(spark, window):
    rng, texts, expected = Random(3), [], []
    for count in range(1, 20):
        passage = random_lines(rng, count)
        for occurrence in range(4):
            prefix = random_lines(rng, rng.randint(0, 3))
            suffix = random_lines(rng, rng.randint(1, 3))
            texts.append("\n".join(prefix + passage + suffix))
            expected.append(
                "\n".join(prefix + suffix)
                if occurrence and count >= window
                else texts[-1]
            )
    result_df = remove_repeated_chunks(
        make_documents_df(spark, enumerate(texts)), window=window
    )
    assert collect_sorted(result_df, "doc_id", "text") == list(enumerate(expected))


def test_edge_case_rows(spark, many_partitions):
    rows = [
        (1, None),
        (2, ""),
        (3, "lone"),
        (4, "lone"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, "a\nb"),
        (None, "a\nb"),
    ]
    rows += [(7, "A\nb"), (8, "\n\n"), (9, "\n\n"), (10, " \nlone"), (11, " \nlone")]
    result_df = remove_repeated_chunks(
        with_conflicting_columns(
            make_documents_df(spark, rows), "N_Removed", "document", "suspects"
        )
    )
    expected = [
        (doc_id, "" if doc_id in (6, None) else text, int(doc_id in (6, None)))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "n_removed"), expected)
    assert set(collect_sorted(result_df, "row", "a.b", "document", "suspects")) == {
        ("mine",) * 4
    }
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()


def test_collapses_run_of_identical_lines(spark):
    [(text,)] = collect_sorted(
        remove_repeated_chunks(
            make_documents_df(spark, [(1, "top\n" + "again\n" * 500 + "end")])
        ),
        "text",
    )
    assert (
        text.startswith("top\nagain\n")
        and text.endswith("end")
        and text.count("again") < 10
    )


def test_deduplicates_within_very_long_document(spark):
    unique_lines = [f"line {number}" for number in range(100_000)]
    [(text,)] = collect_sorted(
        remove_repeated_chunks(
            make_documents_df(spark, [(1, "\n".join(unique_lines * 2))])
        ),
        "text",
    )
    assert text.split("\n")[:100_000] == unique_lines and text.count("\n") < 100_030


def test_job_has_native_plan_and_shuffles_documents_once(
    spark, data_dir, many_partitions
):
    result_df = queries.deduplicated_lines(spark, data_dir)
    assert_native_plan(result_df)
    [(text_bytes,)] = (
        read_corpus(spark, data_dir, "documents")
        .agg(F.sum(octet_length("text")))
        .collect()
    )
    assert (
        text_bytes
        < sum_plan_metric(result_df, "ShuffleExchangeExec", "dataSize")
        < 1.5 * text_bytes
    )
