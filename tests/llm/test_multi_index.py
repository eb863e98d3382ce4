"""Tests comparing the inverted multi-index with brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from floorwave.llm import queries
from floorwave.llm.multi_index import (
    CellGrid,
    build_index,
    calibrate_budget,
    find_nearest_entries,
    search,
)
from floorwave.llm.tables import read_corpus
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        candidates = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def compute_recall(neighbours, ground_truth: list[tuple]) -> float:
    return len(
        set(collect_sorted(neighbours, "query_id", "vec_id"))
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_heap_traversal_visits_all_non_empty_cells_in_distance_order():
    rng = np.random.default_rng(15)
    first_codebook = rng.random((7, 3))
    second_codebook = rng.random((5, 2))
    counts = rng.integers(3, size=35)
    query = rng.random(5)
    distances = [
        math.dist(query, [*left, *right])
        for left in first_codebook
        for right in second_codebook
    ]
    cells = [cell for cell in np.argsort(distances) if counts[cell]]
    visited = CellGrid(
        first_codebook, second_codebook, counts, np.cumsum(counts) - counts
    ).walk(query)
    assert list(visited) == list(zip(cells, np.cumsum(counts[cells]) - counts[cells]))


def test_calibrated_budget_prunes_search_and_generalises_to_unseen_queries(spark):
    rng = np.random.default_rng(16)
    centres = rng.normal(0, 2, (30, 16))
    rows = list(
        enumerate(
            (
                centres[rng.integers(30, size=4000)] + rng.normal(0, 1, (4000, 16))
            ).tolist()
        )
    )
    index = build_index(table(spark, rows), sample_rows=1500)
    budget, measured_recall = calibrate_budget(index, table(spark, rows[:100]), 10)
    assert index.entries.count() == 4000 and budget < 400
    calibration_neighbours_df = search(index, table(spark, rows[:100]), 10, budget)
    assert compute_recall(
        calibration_neighbours_df, brute_force_knn(rows, rows[:100], 10)
    ) == pytest.approx(measured_recall)
    assert (
        compute_recall(
            search(index, table(spark, rows[-100:]), 10, budget),
            brute_force_knn(rows, rows[-100:], 10),
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1, 1e7), (1, 1e9), (1e-162, 0), (1e150, 1e160)]
)
def test_matrix_product_pruning_is_robust_to_rounding_error(scale, offset):
    rng = np.random.default_rng(18)
    query_vectors, entries = (
        offset + scale * rng.integers(4, size=(num_rows, 6)).astype(float)
        for num_rows in (40, 500)
    )
    ids = rng.permutation(500)
    candidate_mask = rng.random((40, 500)) < np.linspace(0, 1, 40)[:, None] ** 3
    distances = np.sqrt(((entries - query_vectors[:, None]) ** 2).sum(axis=2))
    expected = [
        (query_index, row, score)
        for query_index, rows in enumerate(map(np.flatnonzero, candidate_mask))
        for score, _, row in sorted(zip(distances[query_index, rows], ids[rows], rows))[
            :10
        ]
    ]
    assert (
        list(
            zip(*find_nearest_entries(query_vectors, entries, ids, candidate_mask, 10))
        )
        == expected
    )


def test_measured_recall_is_accurate_for_vectors_far_from_origin(spark):
    rows = list(enumerate((1e7 + np.random.default_rng(19).random((600, 4))).tolist()))
    index = build_index(table(spark, rows))
    queries_df = table(spark, rows[:30])
    budget, measured_recall = calibrate_budget(index, queries_df, 10)
    assert compute_recall(
        search(index, queries_df, 10, budget), brute_force_knn(rows, rows[:30], 10)
    ) == pytest.approx(measured_recall)


def test_skewed_cell_spans_pages_and_ties_break_by_smallest_id(spark):
    vectors = np.random.default_rng(17).random((3000, 3)).tolist()
    rows = [(vec_id, vectors[vec_id if vec_id % 2 else 0]) for vec_id in range(3000)]
    index = build_index(table(spark, rows))
    assert (
        max(count for _, count in index.entries.groupBy("page").count().collect())
        < 1.3 * index.page_rows
        < 600
    )
    assert_rows_equal(
        search(index, table(spark, rows[:6]), 10, 3000),
        brute_force_knn(rows, rows[:6], 10),
        1e-12,
    )


def test_returns_k_neighbours_despite_duplicate_vectors_and_rows(spark):
    rows = [(vec_id, [1.0 + vec_id % 3, 2.0]) for vec_id in [*range(90), *[0, 31] * 15]]
    neighbours_df = search(
        build_index(table(spark, rows)), table(spark, rows), 10, len(rows)
    )
    assert_rows_equal(neighbours_df, brute_force_knn(rows, rows[:90], 10))


@pytest.mark.parametrize("dimensions", [1, 3])
def test_edge_case_rows(spark, dimensions):
    valid_rows = [
        (vec_id, [value] * dimensions)
        for vec_id, value in [(1, 1.0), (2, 2.0), (2, 2.0), (3, 3.0)]
    ]
    invalid_vectors = [
        [value] * dimensions for value in (0.0, None, math.nan, -math.inf)
    ] + [None, [], [1.0] * 9]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0] * dimensions)],
        ),
        "vector",
        "cell",
    )
    index = build_index(embeddings_df)
    neighbours_df = search(
        index, embeddings_df, 10, calibrate_budget(index, embeddings_df, 10)[0]
    )
    assert_rows_equal(
        neighbours_df, brute_force_knn(valid_rows, list(dict(valid_rows).items()), 10)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    index = build_index(table(spark, rows))
    for queries_df in table(spark, rows), table(spark, []):
        assert (
            search(
                index, queries_df, 10, calibrate_budget(index, queries_df, 10)[0]
            ).collect()
            == []
        )


def test_job_meets_recall_target_with_exact_scores(spark, data_dir):
    rows = collect_sorted(read_corpus(spark, data_dir, "embeddings"))
    neighbours = queries.nearest_neighbours(spark, data_dir).toArrow()
    vectors = dict(rows)
    ground_truth = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert (
        len(neighbours) == len(ground_truth)
        and compute_recall(neighbours, ground_truth) >= 0.95
    )
    for query_id, _, vec_id, score in collect_sorted(neighbours):
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
