"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and each pair of centroids defines a cell. A query
uses a heap to traverse cells in order of summed distance until it reaches a candidate budget. The candidates
are then reranked by exact Euclidean distance. The budget is calibrated against brute-force search.

Entries are stored in cell order in pages of bounded size, so a large cell spans multiple pages. Each query is
routed to the pages that cover its cells, where a task keeps one page in memory and processes its queries in
blocks. Only the codebooks and per-cell counts are broadcast, and both are bounded by ``MAX_CENTROIDS``.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from floorwave.algorithms.ordering import top_n_per_group
from floorwave.llm.frames import group_batches_by_key, broadcast_model, uniform
from floorwave.llm.texts import expand_counts
from floorwave.runtime import alias_columns, get_partition_count, spread, stage_table

MAX_CENTROIDS = 1024
_ROWS_PER_CELL = 8
_PAGE_ROWS = (128, 32_768)
_BLOCK_ROWS = 2048
_BLOCK_PAIRS = 2**20


@dataclass(frozen=True)
class CellGrid:
    """The two codebooks, with per-cell entry counts and start offsets.

    Cell ``i * len(second) + j`` pairs centroid ``i`` of ``first`` with centroid ``j`` of ``second``.
    """

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells, nearest first, each with the total entry count of the preceding cells."""
        halves = zip(_split_halves(query), (self.first, self.second))
        distances = [
            ((centroids - half) ** 2).sum(axis=1) for half, centroids in halves
        ]
        rows, columns = (
            np.argsort(values, kind="stable").tolist() for values in distances
        )
        row_distances, column_distances = (
            np.sort(values).tolist() for values in distances
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        entries_seen = 0
        while heap:
            _, row, column = heapq.heappop(heap)
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            cell = rows[row] * len(columns) + columns[column]
            if count := self.counts.item(cell):
                yield cell, entries_seen
                entries_seen += count

    def nearest_cells(self, query: np.ndarray, budget: int) -> np.ndarray:
        """Return the sorted ids of the nearest cells needed to cover ``budget`` entries, or the whole index if smaller."""
        cells = []
        for cell, entries_seen in self.walk(query):
            if entries_seen >= budget:
                break
            cells.append(cell)
        return np.sort(np.array(cells, np.int32))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` has ``size`` rows of ``vec_id``, ``vector``, ``cell`` and ``page``."""

    entries: DataFrame
    grid: Callable[[], CellGrid]
    size: int
    dimensions: int
    page_rows: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.where(is_valid).select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )


def build_index(df: DataFrame, *, sample_rows: int = 32_768) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on at most ``sample_rows`` distinct vectors.

    Only vectors with the most common dimensionality are indexed. Duplicate rows are kept as separate entries.
    """
    spark = df.sparkSession
    vectors_df = filter_valid_vectors(df)
    length_counts_df = vectors_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, size = length_counts_df.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors_df = vectors_df.where(F.size("vector") == dimensions)

    sample_df = (
        vectors_df.where(uniform("vec_id", "vector") * size < sample_rows)
        .select("vector")
        .distinct()
    )
    sample = _to_matrix(
        sample_df.orderBy(xxhash64("vector")).limit(sample_rows).toArrow()["vector"],
        dimensions,
    )
    num_centroids = min(MAX_CENTROIDS, math.isqrt(size // _ROWS_PER_CELL) + 1)
    codebooks = spark.sparkContext.broadcast(
        [_fit_k_means(half, num_centroids) for half in _split_halves(sample)]
    )

    @arrow_udf("int")
    def assign_cell(batch: pa.Array) -> pa.Array:
        row, column = map(
            _nearest_centroid,
            _split_halves(_to_matrix(batch, dimensions)),
            codebooks.value,
        )
        return pa.array(row * len(codebooks.value[1]) + column, pa.int32())

    salt = xxhash64(monotonically_increasing_id())
    entries_df = stage_table(
        vectors_df.withColumns({"cell": assign_cell("vector"), "salt": salt})
    )
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    counts = np.zeros(math.prod(map(len, codebooks.value)), np.int64)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    grid = broadcast_model(
        spark, CellGrid(*codebooks.value, counts, np.cumsum(counts) - counts)
    )
    page_rows = int(np.clip(size // get_partition_count(spark) + 1, *_PAGE_ROWS))

    @arrow_udf("int")
    def assign_page(cell: pa.Array, salt: pa.Array) -> pa.Array:
        cells = cell.to_numpy()
        return pa.array(
            (grid().starts[cells] + salt.to_numpy() % grid().counts[cells])
            // page_rows,
            pa.int32(),
        )

    paged_df = entries_df.withColumn("page", assign_page("cell", "salt")).drop("salt")
    return MultiIndex(paged_df, grid, size, dimensions, page_rows)


def search(index: MultiIndex, queries: DataFrame, k: int, budget: int) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among at least ``budget`` candidates.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. Invalid queries are dropped, and duplicate ids are
    resolved to the minimum vector. Entries with the same id as the query are excluded.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score`` columns. ``score`` is the Euclidean distance
    in double precision, with ties broken by the smaller id.
    """
    grid, dimensions, page_rows, budget = (
        index.grid,
        index.dimensions,
        index.page_rows,
        max(budget, k + 1),
    )

    def find_pages(query: np.ndarray) -> list[tuple[int, np.ndarray]]:
        cells = grid().nearest_cells(query, budget)
        starts = grid().starts[cells]
        first_page = starts // page_rows
        last_page = (starts + grid().counts[cells] - 1) // page_rows
        cell_idx, page_offset = expand_counts(last_page - first_page + 1)
        pages, bounds = np.unique(first_page[cell_idx] + page_offset, return_index=True)
        return [
            (page, cells[cell_idx[lo:hi]])
            for page, (lo, hi) in zip(
                pages.tolist(), pairwise([*bounds, len(cell_idx)])
            )
        ]

    @arrow_udf("array<struct<page int, cells array<int>>>")
    def route_queries(batch: pa.Array) -> pa.Array:
        probe_type = pa.struct([("page", pa.int32()), ("cells", pa.list_(pa.int32()))])
        return pa.array(
            [find_pages(query) for query in _to_matrix(batch, dimensions)],
            pa.list_(probe_type),
        )

    queries_df = _deduplicate_queries(
        filter_valid_vectors(queries).where(F.size("vector") == dimensions)
    )
    # Repartition by a hash of the id; using the id itself would keep the aggregation's few coalesced partitions.
    queries_df = spread(queries_df, xxhash64("vec_id"))
    probes_df = queries_df.select(
        "vec_id", "vector", inline(route_queries("vector")), lit(1).alias("is_query")
    )
    combined_df = index.entries.withColumn("is_query", lit(0)).unionByName(
        probes_df, allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(
        get_partition_count(queries.sparkSession), "page"
    )
    candidates_df = partitioned_df.sortWithinPartitions(
        "page", "is_query", "cell"
    ).mapInArrow(
        lambda batches: _rerank(batches, dimensions, k),
        "query_id bigint, vec_id bigint, score double",
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], ["score", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", col("rank").cast("int"), "vec_id", "score")


def calibrate_budget(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sample_queries: int = 256,
) -> tuple[int, float]:
    """Return the smallest budget that achieves ``recall``, and the recall measured at that budget.

    Ground truth comes from a blockwise brute-force search of all entries for up to ``sample_queries`` queries.
    """
    queries_df = _deduplicate_queries(
        filter_valid_vectors(queries).where(F.size("vector") == index.dimensions)
    )
    sample = queries_df.orderBy(xxhash64("vec_id")).limit(sample_queries).toArrow()
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["vector"], index.dimensions)
    ground_truth = (
        _brute_force_search(index, ids, vectors, k)
        .groupBy("query_no")
        .agg(collect_list("cell"))
        .collect()
    )

    required_budgets = []
    for query_idx, cells in ground_truth:
        for cell, entries_seen in index.grid().walk(vectors[query_idx]):
            if cell in cells:
                required_budgets += [entries_seen + 1] * cells.count(cell)
                if not (cells := [other for other in cells if other != cell]):
                    break
    if not required_budgets:
        return k + 1, 1.0
    budget = int(np.quantile(required_budgets, recall, method="inverted_cdf"))
    return budget, float(np.mean(np.array(required_budgets) <= budget))


def find_nearest_entries(
    queries: np.ndarray,
    entries: np.ndarray,
    ids: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query indices, entry indices and distances for each query's ``k`` nearest ``allowed`` entries.

    A single matrix product prunes entries that are too far away even after accounting for rounding error.
    Exact distances are then computed directly for the remaining few, with ties broken by the smaller id.
    """
    float_info = np.finfo(np.float64)
    tolerance = 8 * (entries.shape[1] + 2) * float_info.eps
    with np.errstate(over="ignore", invalid="ignore"):
        if len(entries) > k:
            entry_sq_norms, query_sq_norms = (
                np.einsum("ij,ij->i", vectors, vectors)
                for vectors in (entries, queries)
            )
            upper_bounds = np.where(
                allowed,
                (-2 * queries) @ entries.T + (1 + tolerance) * entry_sq_norms,
                np.inf,
            )
            cutoff = (
                np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
                + 2 * tolerance * query_sq_norms
                + float_info.tiny
            )
            allowed = allowed & ~(
                upper_bounds - 2 * tolerance * entry_sq_norms > cutoff[:, None]
            )
        results = []
        for query_idx, rows in enumerate(map(np.flatnonzero, allowed)):
            scores = np.sqrt(((entries[rows] - queries[query_idx]) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[rows], scores))[:k]
            results.append((np.full(len(top_k), query_idx), rows[top_k], scores[top_k]))
    return list(map(np.concatenate, zip(*results)))


def _deduplicate_queries(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(*alias_columns(vector="min(vector)"))


def _brute_force_search(
    index: MultiIndex, ids: np.ndarray, vectors: np.ndarray, k: int
) -> DataFrame:
    """Return the exact nearest neighbours and their cells for a bounded set of queries."""
    broadcast_queries = index.entries.sparkSession.sparkContext.broadcast(vectors)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_queries.value
        for batch in filter(len, batches):
            entry_ids = batch["vec_id"].to_numpy()
            entries = _to_matrix(batch["vector"], queries.shape[1])
            for block in _split_query_blocks(len(ids), len(entries)):
                allowed = ids[block, None] != entry_ids
                query_idx, rows, scores = find_nearest_entries(
                    queries[block], entries, entry_ids, allowed, k
                )
                columns = [
                    block.start + query_idx,
                    entry_ids[rows],
                    batch["cell"].take(rows),
                    scores,
                ]
                yield pa.record_batch(
                    columns, names=["query_no", "vec_id", "cell", "score"]
                )

    candidates_df = index.entries.drop("page").mapInArrow(
        search_partition, "query_no bigint, vec_id bigint, cell int, score double"
    )
    return top_n_per_group(candidates_df, ["query_no"], ["score", "vec_id"], k)


def _rerank(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """For each query routed to a page, yield its ``k`` nearest entries within the cells it probes."""
    loaded_page = None
    for (page, is_query), group in group_batches_by_key(batches, "page", "is_query"):
        if not is_query:
            entries = _prune_duplicate_vectors(
                pa.Table.from_batches(list(group)), dimensions, k
            )
            loaded_page = page
            ids, vectors = entries["vec_id"].to_numpy(), _to_matrix(
                entries["vector"], dimensions
            )
            cells, cell_idx = np.unique(entries["cell"].to_numpy(), return_inverse=True)
            continue
        blocks = (
            batch[block]
            for batch in group
            for block in _split_query_blocks(len(batch), len(ids))
        )
        for probes in blocks if loaded_page == page else ():
            query_ids = probes["vec_id"].to_numpy()
            queries = _to_matrix(probes["vector"], dimensions)
            cell_mask = _build_cell_mask(probes["cells"], cells)
            candidates = np.flatnonzero(cell_mask.any(axis=0)[cell_idx])
            allowed = cell_mask.take(cell_idx[candidates], axis=1) & (
                query_ids[:, None] != ids[candidates]
            )
            query_idx, rows, scores = find_nearest_entries(
                queries, vectors[candidates], ids[candidates], allowed, k
            )
            yield pa.record_batch(
                [query_ids[query_idx], ids[candidates[rows]], scores],
                names=["query_id", "vec_id", "score"],
            )


def _prune_duplicate_vectors(entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Drop duplicate vectors that cannot be in the top ``k`` for any query.

    Identical vectors tie on distance, so only the ``k`` smallest ids can rank. One extra id is kept because a
    query's own id is excluded from its results.
    """
    keys = np.column_stack(
        [entries["cell"].to_numpy(), _to_matrix(entries["vector"], dimensions)]
    )
    _, group_ids = np.unique(
        keys.view(f"V{keys[0].nbytes}").ravel(), return_inverse=True
    )
    ids = entries["vec_id"].to_numpy()
    order = np.lexsort((ids, group_ids))
    ids, group_ids = ids[order], group_ids[order]
    id_rank = np.cumsum(ids != np.roll(ids, 1))
    return entries.take(
        np.sort(order[id_rank - id_rank[np.searchsorted(group_ids, group_ids)] <= k])
    )


def _split_query_blocks(num_queries: int, num_entries: int) -> list[slice]:
    block_size = _BLOCK_PAIRS // num_entries + 1
    return [
        slice(start, start + block_size) for start in range(0, num_queries, block_size)
    ]


def _build_cell_mask(probed_cells: pa.ListArray, cells: np.ndarray) -> np.ndarray:
    """Return a boolean mask of which ``cells`` appear in each list of ``probed_cells``. ``cells`` must be sorted."""
    flat_cells = probed_cells.flatten().to_numpy()
    query_idx = np.repeat(np.arange(len(probed_cells)), probed_cells.value_lengths())
    is_present = np.isin(flat_cells, cells)
    mask = np.zeros((len(probed_cells), len(cells)), bool)
    mask[query_idx[is_present], np.searchsorted(cells, flat_cells[is_present])] = True
    return mask


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return values.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = (centroids**2).sum(axis=1)
    blocks = np.array_split(vectors, len(vectors) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [(sq_norms - 2 * block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _fit_k_means(
    vectors: np.ndarray, num_centroids: int, num_iterations: int = 12
) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first pre-shuffled vectors. Empty clusters keep their centroid."""
    centroids = (
        vectors[:num_centroids].copy()
        if len(vectors)
        else np.zeros((1, vectors.shape[1]))
    )
    for _ in range(num_iterations):
        assignments = _nearest_centroid(vectors, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        for column, values in zip(centroids.T, vectors.T):
            np.divide(
                np.bincount(assignments, values, len(centroids)),
                cluster_sizes,
                out=column,
                where=cluster_sizes > 0,
            )
    return centroids
