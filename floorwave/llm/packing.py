"""Length-bucketed batching of token sequences that minimises padding for a given number of buckets.

A single aggregation builds the length histogram, which has at most one entry per possible length. Dynamic
programming over the histogram selects the bucket widths. Sequences are then ranked within each bucket using
range partitioning, so a bucket that holds most of the corpus is still distributed across all tasks.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from floorwave.algorithms.ordering import with_rank
from floorwave.llm.frames import constant_array, unwrap_rows, wrap_rows
from floorwave.llm.tokens import load_encoding, tokenise_documents
from floorwave.runtime import alias_columns, release_staged_tables, stage_table


def plan_batches(
    docs: DataFrame, *, vocabulary: str | None = None, max_length: int = 4096
) -> DataFrame:
    """Assign the documents' sequences to batches with :func:`assign_bucketed_batches`, without shuffling token data."""
    return assign_bucketed_batches(
        tokenise_documents(
            docs, load_encoding(vocabulary), max_length, with_tokens=False
        )
    )


def token_batches(
    docs: DataFrame, *, vocabulary: str | None = None, max_length: int = 4096
) -> DataFrame:
    """Build the :func:`plan_batches` batches with :func:`build_padded_batches`, padding with the end-of-text token."""
    encoding = load_encoding(vocabulary)
    return build_padded_batches(
        assign_bucketed_batches(tokenise_documents(docs, encoding, max_length)),
        encoding.eot_token,
    )


def assign_bucketed_batches(
    sequences: DataFrame,
    *,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to each sequence. Indices are contiguous from 0.

    ``sequences`` must have ``doc_id``, ``piece`` and ``n_tokens``. Each batch holds as many padded sequences
    from one bucket as fit in ``token_budget``; only the last batch of a bucket may hold fewer. The order is
    randomised by ``seed`` and is independent of partitioning. Duplicate rows each get their own slot. Null or
    negative lengths are treated as 0. Lengths above the budget raise ``ValueError``; split such sequences first.
    """
    length = greatest("n_tokens", lit(0))
    sort_key = xxhash64(lit(seed), "doc_id", "piece", "n_tokens")
    # Materialise the row number used as a tiebreaker for duplicate rows so that it is stable across task retries.
    staged = stage_table(
        wrap_rows(
            sequences,
            length=length,
            draw=sort_key,
            row_no=monotonically_increasing_id(),
        )
    )
    histogram = dict(
        staged.groupBy(least("length", lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError(
            f"{histogram[token_budget + 1]} sequences are longer than the budget of {token_budget}."
        )

    widths = find_optimal_widths(histogram, buckets)
    capacities = token_budget // np.maximum(np.array(widths, np.int64), 1)
    bucket_sizes = np.zeros(len(widths), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(widths, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_counts = -(-bucket_sizes // capacities)

    bucket = size(
        F.filter(constant_array(widths, "int"), lambda width: width < col("length"))
    )
    ranked = with_rank(
        staged.withColumn("bucket", bucket), ["bucket"], ["draw", "row_no"], "rank_no"
    )
    release_staged_tables(staged)

    position = col("rank_no") - 1
    capacity = constant_array(capacities.tolist(), "bigint")[col("bucket")]
    first_batch_id = constant_array(
        (np.cumsum(batch_counts) - batch_counts).tolist(), "bigint"
    )[col("bucket")]
    return unwrap_rows(
        ranked,
        sequences,
        bucket=col("bucket"),
        padded_length=constant_array(widths, "int")[col("bucket")],
        batch_id=first_batch_id + call_function("div", position, capacity),
        slot=(position % capacity).cast("int"),
    )


def find_optimal_widths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` widths, in ascending order, that minimise total padding for a length histogram."""
    if buckets < 1:
        raise ValueError("There must be at least one bucket.")
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[k, j] is the minimum token count, including padding, for the j shortest lengths in k buckets.
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    best_split = np.zeros_like(cost)
    for end, width in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + width * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_split[1:, end] = split_costs.argmin(axis=1)
        cost[1:, end] = split_costs[np.arange(buckets), best_split[1:, end]]

    widths, end = [], len(lengths)
    while end:
        widths.append(lengths[end - 1])
        end = best_split[buckets - len(widths) + 1, end]
    return widths[::-1]


def build_padded_batches(batched: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate sequences with ``tokens`` into one row per batch: ``doc_ids``, ``lengths`` and the ``input_ids`` matrix.

    The token budget bounds the size of each batch. Null ``tokens`` are treated as an empty array.
    """
    tokens = coalesce("tokens", array().cast("array<int>"))
    padded = concat(
        tokens, array_repeat(lit(pad_id), col("padded_length") - size(tokens))
    )
    sequence = struct(
        "slot", "doc_id", size(tokens).alias("length"), padded.alias("ids")
    )
    batches = batched.groupBy("batch_id", "padded_length").agg(
        sort_array(collect_list(sequence)).alias("members")
    )
    columns = alias_columns(
        doc_ids="members.doc_id", lengths="members.length", input_ids="members.ids"
    )
    return batches.select("batch_id", "padded_length", *columns)
