"""Corpus-wide deduplication of multi-line passages, using only built-in Spark functions.

Texts are split by content-defined chunking, using a rolling hash over their line hashes. Chunk boundaries
fall where the hash is unique in the corpus, which marks both ends of a repeated passage, and at local minima
of the hash within the passage. Boundaries are position-independent, so every occurrence of a passage is
chunked the same way. Local minima are never adjacent, so chunks have at least two lines (three on average).

Hashes only identify candidate duplicates, which are then compared byte for byte. The documents themselves
are shuffled once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from floorwave.llm.frames import let, unwrap_rows, wrap_rows, wrapped_column
from floorwave.runtime import join_hot, alias_columns, stage_table

# Matches a line break before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_chunks(docs: DataFrame, *, window: int = 2) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_chunks`` and ``n_removed``, keeping every row.

    The first occurrence of each chunk is kept, ordered by ``doc_id`` (nulls last), text hash and position in
    the text. Only chunks of two or more non-blank lines are removed, so a single line is always kept, while
    a later duplicate of a longer text becomes empty. Null texts stay null and have no chunks. Rows with the
    same id and text are treated as one document and get the same result. ``window`` is the rolling hash size
    in lines, and therefore the length of the shortest detectable passage.
    """
    if window < 2:
        raise ValueError("The rolling hash needs a window of at least two lines.")
    # Wrap the row in an array so column pruning is the same for both consumers and they can reuse one shuffle.
    wrapped_df = wrap_rows(docs, document=_document_key("xxhash64(text)")).withColumn(
        "row", array("row")
    )
    joined_df = wrapped_df.join(
        _find_candidate_chunks(docs, window), "document", "left"
    ).withColumn("row", element_at("row", 1))
    text = wrapped_column(docs, "text")
    spans = col("spans")
    first_occurrences_df = _find_first_occurrences(
        joined_df.where(spans.isNotNull()), split_lines(text)
    )

    removed_chunks = array_except(
        _array_indices(spans), coalesce("firsts", array().cast("array<int>"))
    )
    removed_lines = flatten(
        transform(removed_chunks, lambda i: _span_indices(spans[i]))
    )
    intra_chunk_breaks = aggregate(
        spans, lit(0), lambda acc, span: acc + span.end - span.start - 1
    )
    return unwrap_rows(
        joined_df.join(first_occurrences_df, "document", "left"),
        docs,
        text=when(
            array_size(removed_chunks) > 0,
            _remove_lines(split_lines(text), removed_lines),
        ).otherwise(text),
        n_chunks=zeroifnull(array_size(split_lines(text)))
        - zeroifnull(intra_chunk_breaks),
        n_removed=zeroifnull(array_size(removed_chunks)),
    )


def split_lines(text: Column) -> Column:
    """Split a text into lines, each including any blank lines after it. Joining with newlines restores the text."""
    return split(text, _LINE_BREAK_PATTERN)


def fingerprint(line: Column) -> Column:
    """Hash a line. A collision can shift a chunk boundary, but never causes a unique chunk to be removed."""
    return xxhash64(line)


def rolling_hashes(lines: Column, window: int = 2) -> Column:
    """Return the cyclic polynomial hash of the ``window`` lines starting at each line, or null if incomplete."""

    def update_hash(acc: Column, line_hash: Column) -> Column:
        return (
            shiftleft(acc, 1)
            .bitwiseOR(shiftrightunsigned(acc, 63))
            .bitwiseXOR(line_hash)
        )

    def hash_windows(hashes: Column) -> Column:
        return transform(
            hashes,
            lambda _, i: reduce(
                update_hash, [get(hashes, i + offset) for offset in range(window)]
            ),
        )

    # Only the first line can be blank, in which case its hash is null.
    return let(
        transform(
            lines, lambda line, i: when((i > 0) | line.rlike(r"\S"), fingerprint(line))
        ),
        hash_windows,
    )


def chunk_spans(repeated_windows: Column, window: int = 2) -> Column:
    """Return a text's multi-line chunks as ``start`` (inclusive) and ``end`` (exclusive) line indices.

    ``repeated_windows`` is a sorted array of the line index (``place``) and rolling hash (``mark``) of each window
    that repeats in the corpus. A run of identical lines has no local minimum and is split into pairs.
    """

    def build_spans(windows: Column) -> Column:
        def find_boundaries(current: Column, i: Column) -> Column:
            previous = get(windows, i - 1)
            following = get(windows, i + 1)
            is_first = previous.isNull() | (previous.place + window <= current.place)
            is_last = following.isNull() | (current.place + window <= following.place)
            is_local_min = (current.mark < previous.mark) & (
                current.mark < following.mark
            )
            is_plateau_split = (
                (current.mark == previous.mark)
                & (current.mark == following.mark)
                & (current.place % 2 == 1)
            )
            boundary = when(
                ~is_first & ~is_last & (is_local_min | is_plateau_split),
                current.place + window - 1,
            )
            start = when(is_first, current.place).otherwise(boundary)
            end = when(is_last, current.place + window).otherwise(boundary)
            return struct(*alias_columns(start=start, end=end))

        def pair_boundaries(boundaries: Column) -> Column:
            starts = array_compact(boundaries.start)
            ends = array_compact(boundaries.end)
            return zip_with(
                starts,
                ends,
                lambda start, end: struct(*alias_columns(start=start, end=end)),
            )

        return let(transform(windows, find_boundaries), pair_boundaries)

    return let(repeated_windows, build_spans)


def _find_candidate_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``spans`` of candidate duplicate chunks for each document that has any."""
    hashes = rolling_hashes(split_lines(col("text")), window)
    hashed_df = docs.select(
        "doc_id", *alias_columns(text_hash="xxhash64(text)", marks=hashes)
    )
    exploded_df = hashed_df.select(
        "doc_id", "text_hash", posexplode_outer("marks").alias("place", "mark")
    )
    windows_df = stage_table(exploded_df.dropna(subset="mark"))
    repeated_hashes_df = (
        windows_df.groupBy("mark").count().where("count > 1").select("mark")
    )
    return (
        join_hot(windows_df, repeated_hashes_df, ["mark"])
        .select(_document_key("text_hash").alias("document"), "place", "mark")
        .groupBy("document")
        .agg(
            *alias_columns(
                spans=chunk_spans(
                    sort_array(collect_set(struct("place", "mark"))), window
                )
            )
        )
    )


def _document_key(text_hash: str) -> Column:
    """Build the document join key. Fields are non-nullable so joins add no cast, which would lose the partitioning."""
    return struct(
        *alias_columns(
            no_id="doc_id IS NULL",
            doc_id="coalesce(doc_id, 0)",
            text_hash=f"coalesce({text_hash}, 0)",
        )
    )


def _find_first_occurrences(candidates_df: DataFrame, lines: Column) -> DataFrame:
    """Return, per document, the ``spans`` indices of chunks that are first occurrences by exact byte comparison."""

    def extract_chunks(all_lines: Column) -> Column:
        return transform(
            "spans", lambda span: _join_lines(all_lines, _span_indices(span))
        )

    return (
        candidates_df.select(
            "document", posexplode(let(lines, extract_chunks)).alias("place", "chunk")
        )
        .groupBy(col("chunk").cast("binary"))
        .agg(*alias_columns(first="min(struct(document, place))"))
        .select("first.*")
        .groupBy("document")
        .agg(*alias_columns(firsts="collect_list(place)"))
    )


def _remove_lines(lines: Column, indices: Column) -> Column:
    return let(
        lines,
        lambda all_lines: _join_lines(
            all_lines, array_except(_array_indices(all_lines), indices)
        ),
    )


def _join_lines(lines: Column, places: Column) -> Column:
    return array_join(transform(places, lambda i: lines[i]), "\n")


def _span_indices(span: Column) -> Column:
    return sequence(span.start, span.end - 1)


def _array_indices(values: Column) -> Column:
    return transform(values, lambda _, i: i)
