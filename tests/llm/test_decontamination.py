"""Tests for the suffix automaton and for detecting and removing benchmark contamination."""

from random import Random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorwave.llm import queries
from floorwave.llm.decontamination import (
    MatchThresholds,
    find_contamination,
    remove_contamination,
)
from floorwave.llm.sql import BENCHMARK_OVERLAP_SQL
from floorwave.llm.suffix_automaton import SuffixAutomaton
from floorwave.llm.tables import read_corpus
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted

WORDS_STRATEGY = st.text("abc", max_size=14)
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


@settings(max_examples=500)
@given(
    st.lists(WORDS_STRATEGY, max_size=5),
    WORDS_STRATEGY,
    st.integers(1, 5),
    st.sampled_from([0.3, 0.5, 1.0]),
)
def test_automaton_matches_brute_force_window_search(items, text, length, coverage):
    window_length = MatchThresholds(length, coverage).window_length
    expected_positions = set()
    expected_item_ids = set()
    for item_id, item in enumerate(items):
        width = window_length(len(item))
        for start in range(len(text) - width + 1):
            if text[start : start + width] in item:
                expected_positions.update(range(start, start + width))
                expected_item_ids.add(str(item_id))
    substrings = (
        text[start:end] for end in range(len(text) + 1) for start in range(end)
    )
    automaton = SuffixAutomaton.of(
        [(str(item_id), item) for item_id, item in enumerate(items)], window_length
    )
    longest_match, spans, item_ids = automaton.scan(text)
    assert longest_match == max(
        (
            len(substring)
            for substring in substrings
            if any(substring in item for item in items)
        ),
        default=0,
    )
    assert ({position for span in spans for position in range(*span)}, item_ids) == (
        expected_positions,
        expected_item_ids,
    )
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1


def test_job_matches_reference_sql_without_shuffle(spark, data_dir):
    result_df = queries.benchmark_overlap(spark, data_dir)
    with duckdb.connect() as connection:
        for table_name in "documents", "benchmark":
            connection.register(
                table_name, read_corpus(spark, data_dir, table_name).toArrow()
            )
        assert_rows_equal(
            result_df, connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table()
        )
    assert result_df.where(
        "contaminated"
    ).count() > 0 and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("part_words", [1000, 10])
def test_edge_case_rows_with_single_or_multiple_automata(spark, part_words):
    items = [
        (9, NUMBER_WORDS_TEXT),
        (10, NUMBER_WORDS_TEXT),
        (10, NUMBER_WORDS_TEXT),
        (2, "Twelve, É!"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    filler = random_text(Random(10), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "🙂 ONE-two three\nfour five six seven eight nine ten eleven twelve É."),
        (4, "two three four five six seven eight nine ten"),
        (5, "twelve é"),
        (5, "twelve é"),
        (None, f"{filler} (no id)"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "spans", "found")
    matches_df = find_contamination(
        docs_df, make_documents_df(spark, items, "item_id"), part_words=part_words
    )
    assert collect_sorted(
        matches_df, "doc_id", "n_words", "n_hit", "longest_match", "item_ids"
    ) == [
        (None, 200_002, 2, 2, []),
        (1, 0, 0, 0, []),
        (2, 0, 0, 0, []),
        (3, 14, 13, 12, ["10", "2", "9"]),
        (4, 9, 0, 9, []),
        (5, 2, 0, 1, []),
        (5, 2, 0, 1, []),
    ]
    expected_cleaned = [(None, f"{filler} ( … )"), *rows[:2], *rows[3:6]]
    assert (
        collect_sorted(remove_contamination(matches_df), "doc_id", "text")
        == expected_cleaned
    )
    assert (3, "🙂  … .", "mine") in collect_sorted(
        remove_contamination(matches_df, max_share=1), "doc_id", "text", "found"
    )


def test_removing_passage_does_not_create_new_match(spark):
    benchmark_df = make_documents_df(
        spark, [(1, NUMBER_WORDS_TEXT), (2, "alpha beta")], "item_id"
    )
    nested_df = make_documents_df(
        spark, [(1, NUMBER_WORDS_TEXT.replace("six", "six alpha beta"))]
    )
    cleaned_df = remove_contamination(find_contamination(nested_df, benchmark_df))
    assert collect_sorted(find_contamination(cleaned_df, benchmark_df), "n_hit") == [
        (0,)
    ]


def test_coverage_threshold_detects_partial_match_of_short_item(spark):
    docs_df = make_documents_df(spark, [(1, "x a b c y"), (2, "a b y")])
    benchmark_df = make_documents_df(spark, [(1, "a b c d")], "item_id")
    matches_df = find_contamination(
        docs_df, benchmark_df, MatchThresholds(coverage=0.75)
    )
    assert collect_sorted(matches_df, "doc_id", "n_hit") == [(1, 3), (2, 0)]


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_documents_df(spark, [(1, "a")], "item_id")
    ).isEmpty()
    assert collect_sorted(
        find_contamination(
            make_documents_df(spark, [(1, "a")]),
            make_documents_df(spark, [], "item_id"),
        ),
        "n_hit",
    ) == [(0,)]
