"""Detection and removal of benchmark contamination in training documents.

Texts are compared word by word. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Benchmark items are indexed in a broadcast suffix automaton and each document is scanned against
it map-side, so the corpus is never shuffled. A benchmark too large for one automaton is split into chunks,
which gives the same result at the cost of one pass over the corpus per chunk.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_union,
    col,
    concat,
    exists,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from floorwave.llm.frames import (
    let,
    broadcast_model,
    unwrap_rows,
    wrap_rows,
    wrapped_column,
)
from floorwave.llm.suffix_automaton import Item, SuffixAutomaton
from floorwave.llm.texts import map_texts
from floorwave.runtime import (
    alias_columns,
    release_staged_tables,
    stage_table,
    with_columns_no_pushdown,
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# A span covers the word offsets [first_word, end_word) and the character offsets [start, end).
_SPAN_TYPE = "struct<first_word int, end_word int, start int, `end` int>"
_MATCHES_SCHEMA = f"n_words bigint, longest_match bigint, spans array<{_SPAN_TYPE}>, item_ids array<string>"


@dataclass(frozen=True)
class MatchThresholds:
    """A match counts as contamination once it reaches ``length`` words or a ``coverage`` fraction of the item."""

    length: int = 10
    coverage: float = 1.0

    def window_length(self, item_word_count: int) -> int:
        """Return the minimum number of consecutive matching words needed to flag an item of this length."""
        return max(
            1, min(self.length, math.ceil(round(self.coverage * item_word_count, 9)))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    *,
    part_words: int = 300_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``longest_match``, ``spans`` and ``item_ids`` to every document.

    ``benchmark`` must have ``item_id`` and ``text``. ``spans`` holds the sorted, disjoint contaminated spans,
    and ``n_hit`` is their total word count. ``item_ids`` holds the leaked items as sorted, distinct strings;
    items with a null id are matched but not listed. ``longest_match`` is the longest run of words shared with
    any item, regardless of the thresholds. Null texts have no words, and duplicate rows are preserved.
    ``part_words`` limits the words per automaton; each word uses about 500 bytes on every worker.
    """
    df, staged_df = wrap_rows(docs), None
    for chunk_idx, items in enumerate(_chunk_benchmark(benchmark, part_words)):
        matches = _find_matches(
            docs, SuffixAutomaton.of(items, thresholds.window_length)
        )
        if chunk_idx:
            previous_df = staged_df
            staged_df = stage_table(df)
            release_staged_tables(previous_df)
            df = with_columns_no_pushdown(staged_df, more=matches).select(
                "row", _merge_matches("found", "more").alias("found")
            )
        else:
            df = with_columns_no_pushdown(df, found=matches)
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    match_cols = {
        name: col("found")[name] for name in ("longest_match", "spans", "item_ids")
    }
    return unwrap_rows(
        df, docs, n_words=col("found.n_words"), n_hit=n_hit, **match_cols
    )


def remove_contamination(
    matches_df: DataFrame, *, max_share: float = 0.5, placeholder: str = " … "
) -> DataFrame:
    """Replace each span in ``text`` with ``placeholder``, given the output of :func:`find_contamination`.

    A document is dropped if more than ``max_share`` of its words are contaminated. Clean and null texts are
    unchanged. The default placeholder counts as a word, so the words around it cannot form a new match.
    """
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(F.length("text")))
    cleaned_text = array_join(
        zip_with(
            starts, ends, lambda start, end: substring("text", start + 1, end - start)
        ),
        placeholder,
    )
    filtered_df = matches_df.where(col("n_hit") <= max_share * col("n_words"))
    return filtered_df.withColumn(
        "text", when(col("n_hit") > 0, cleaned_text).otherwise(col("text"))
    )


def normalise_words(text: str) -> list[bytes]:
    """Tokenise a text into the normalised words used for matching."""
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _chunk_benchmark(benchmark: DataFrame, part_words: int) -> Iterator[list[Item]]:
    """Yield the benchmark items in size-bounded chunks, one at a time. Always yields at least one chunk."""
    items_df = benchmark.dropna(subset="text").select(
        col("item_id").cast("string"), make_valid_utf8("text")
    )
    chunk, word_count = [], 0
    for item_id, text in items_df.toLocalIterator():
        words = normalise_words(text)
        if chunk and word_count + len(words) > part_words:
            yield chunk
            chunk, word_count = [], 0
        if words:
            chunk.append((item_id, words))
            word_count += len(words)
    yield chunk


def _find_matches(docs: DataFrame, automaton: SuffixAutomaton) -> Column:
    get_automaton = broadcast_model(docs.sparkSession, automaton)

    def scan_batch(texts: list[str]) -> list[tuple]:
        scan, results = get_automaton().scan, []
        for text in texts:
            words = normalise_words(text)
            longest_match, ranges, item_ids = scan(words)
            char_offsets = (
                [word.span() for word in _WORD_PATTERN.finditer(text)] if ranges else []
            )
            spans = [
                (first, end, char_offsets[first][0], char_offsets[end - 1][1])
                for first, end in _merge_ranges(ranges)
            ]
            results.append(
                (len(words), longest_match, spans, sorted(item_ids - {None}))
            )
        return results

    return map_texts(scan_batch, _MATCHES_SCHEMA, wrapped_column(docs, "text"))


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _merge_matches(left_col: str, right_col: str) -> Column:
    """Merge the match results from two benchmark chunks into one struct."""

    def merge_spans(spans: Column) -> Column:
        def is_uncovered(word_idx: Column) -> Column:
            return ~exists(
                spans,
                lambda span: (span.first_word <= word_idx) & (word_idx < span.end_word),
            )

        def find_boundaries(get_adjacent_word, *fields: str) -> Column:
            boundary_spans = F.filter(
                spans, lambda span: is_uncovered(get_adjacent_word(span))
            )
            offsets = transform(
                boundary_spans, lambda span: array(*(span[name] for name in fields))
            )
            return sort_array(array_distinct(offsets))

        starts = find_boundaries(
            lambda span: span.first_word - 1, "first_word", "start"
        )
        ends = find_boundaries(lambda span: span.end_word, "end_word", "end")
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start[0], end[0], start[1], end[1]).cast(
                _SPAN_TYPE
            ),
        )

    def get_field_pair(name: str) -> list[Column]:
        return [col(left_col)[name], col(right_col)[name]]

    return struct(
        *alias_columns(
            n_words=col(left_col).n_words,
            longest_match=greatest(*get_field_pair("longest_match")),
            spans=let(concat(*get_field_pair("spans")), merge_spans),
            item_ids=sort_array(array_union(*get_field_pair("item_ids"))),
        )
    )
