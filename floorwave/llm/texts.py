"""Texts as flat arrays, so that a task handles a whole block of them with a few array operations."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A block holds about this much text, each row counting for ROW_BYTES more than its own.
BLOCK_BYTES = 128 * 1024
ROW_BYTES = 1024

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def map_texts(
    function: Callable[[list[str]], Sequence],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """What ``function`` returns for each text of a block. It sees null as empty and broken UTF-8 as U+FFFD."""
    result = DataType.fromDDL(result_type)
    arrow_result = to_arrow_type(result)

    @arrow_udf(result)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(function(block), arrow_result)
                for block in iter_text_blocks(texts)
            ]
        )

    return map_batch(make_valid_utf8(coalesce(text, lit(""))))


def iter_text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Consecutive whole texts of about ``BLOCK_BYTES`` together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES)
    cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
    return (
        texts.slice(start, end - start).to_pylist()
        for start, end in pairwise([0, *cuts, len(texts)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, scrambled one to one."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` children of each parent ``i``: every child's parent, and its number from 0."""
    parents = np.repeat(np.arange(len(counts)), counts)
    return parents, np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the longest runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_sums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each ``values[start:end]``."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=sums[1:])
    return sums[ends] - sums[starts]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each ``values[start:end]``, the same wherever the span lies."""
    powers = np.cumprod(np.full(len(values) + 1, _GOLDEN))
    aligned = (
        span_sums(values * powers[:-1], starts, ends, np.uint64)
        * powers[len(values) - starts]
    )
    return mix64(aligned * np.uint64(pow(int(_GOLDEN), -len(values), 2**64)))


def word_character(character: str) -> int:
    """The code point in lower case of a letter, combining mark or digit, and 0 for anything else."""
    return ord(character.lower()[0]) if category(character)[0] in "LMN" else 0


@dataclass(frozen=True)
class Characters:
    """The code points of a block. Text ``i`` and a line break after it are ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        return cls(
            codes,
            np.cumsum([0, *(len(text) + 1 for text in texts)]),
            np.flatnonzero(np.bincount(codes)),
        )

    def mapped(self, rule: Callable[[str], int], dtype: type) -> np.ndarray:
        """What ``rule`` says of every character; it is asked once for each distinct one."""
        table = np.zeros(self.alphabet.max(initial=0) + 1, dtype)
        table[self.alphabet] = [rule(chr(code)) for code in self.alphabet.tolist()]
        return table.take(self.codes)


@dataclass(frozen=True)
class Words:
    """The words of a block, hashed in lower case. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, characters: Characters) -> Self:
        letters = characters.mapped(word_character, np.uint32)
        starts, ends = find_true_runs(letters > 0)
        return cls(
            span_hashes(letters, starts, ends),
            ends - starts,
            np.searchsorted(starts, characters.bounds),
        )

    def shingles(self, width: int) -> "Bags":
        """Each text's runs of ``width`` words. A text with fewer words, but not none, is one shingle."""
        counts = np.diff(self.bounds)
        widths = np.clip(counts, 1, width)
        owners, offsets = expand_counts(counts - widths + 1)
        starts = self.bounds[owners] + offsets
        return Bags.count(
            owners,
            span_hashes(self.hashes, starts, starts + widths[owners]),
            len(counts),
        )


@dataclass(frozen=True)
class Bags:
    """``size`` weighted sets, as parallel arrays in the order of their owners."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    size: int

    @classmethod
    def count(cls, owners: np.ndarray, elements: np.ndarray, size: int) -> Self:
        """Weigh each owner's distinct elements by how often they occur; ``owners`` is ascending."""
        elements = elements.copy()
        for start, end in pairwise(
            np.searchsorted(owners, np.arange(size + 1)).tolist()
        ):
            elements[start:end].sort()
        is_new = np.ones(len(elements), bool)
        is_new[1:] = (elements[1:] != elements[:-1]) | (owners[1:] != owners[:-1])
        firsts = np.flatnonzero(is_new)
        return cls(
            owners[firsts],
            elements[firsts],
            np.diff(firsts, append=len(elements)),
            size,
        )

    def totals(self) -> np.ndarray:
        """The whole weight of each set."""
        return np.bincount(self.owners, self.weights, self.size)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Owners and tokens of plain sets, one token per unit of weight, that overlap just as the bags do."""
        entries, numbers = expand_counts(self.weights)
        return self.owners[entries], self.elements[entries] + numbers.astype(np.uint64)
