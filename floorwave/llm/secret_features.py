"""Tokenisation and feature extraction for the secret tagger: token shapes, context words and file-level features.

A token is an alphanumeric run, a line break, or any other single non-whitespace character.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from floorwave.llm.texts import (
    Characters,
    mix64,
    find_true_runs,
    span_hashes,
    span_sums,
)

_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _FOREIGN, _JOINER, _MARK = (
    1 << bit for bit in range(7)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _FOREIGN
_LENGTH_BIN_EDGES = [2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48]

# Each feature type is hashed into its own index range, so a rare word never collides with a shape.
_KINDS, _RANGE = 12, 2**16
FEATURE_COUNT = _KINDS * _RANGE

# Each text is followed by this many line breaks, so its features do not depend on other texts in the block.
_CONTEXT_WINDOW = 3


@dataclass(frozen=True)
class Tokens:
    """Tokens from a block of texts, each with its text index, character offsets in that text, and feature row."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_breaks: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        characters = Characters.of(
            [text + "\n" * (_CONTEXT_WINDOW - 1) for text in texts]
        )
        char_classes = characters.mapped(_classify_character, np.uint8)
        in_word = char_classes & _ALPHANUMERIC > 0
        continues_word = in_word & np.roll(in_word, 1)
        starts = np.flatnonzero((char_classes > 0) & ~continues_word)
        ends = np.flatnonzero((char_classes > 0) & ~np.roll(continues_word, -1)) + 1
        bounds = np.searchsorted(starts, characters.bounds)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        first_chars = characters.codes[starts]

        transitions = continues_word & (
            (char_classes ^ np.roll(char_classes, 1)) & (_LOWER | _UPPER | _DIGIT) > 0
        )
        shape = np.where(
            in_word[starts],
            -_compute_shape_features(char_classes, transitions, starts, ends),
            first_chars,
        )
        shape = 2 * shape + (char_classes[starts - 1] > 0)
        # A run is a contiguous sequence of characters used in keys (alphanumerics and +/_-) and may span many tokens.
        in_run = char_classes & (_ALPHANUMERIC | _JOINER) > 0
        is_run_start = in_run[starts] & ~in_run[starts - 1]
        run_shape = np.append(
            _compute_shape_features(char_classes, transitions, *find_true_runs(in_run)),
            0,
        )[np.cumsum(is_run_start) - 1]
        run_shape = (2 * run_shape + is_run_start) * in_run[starts]
        lowercased = characters.mapped(
            lambda character: ord(character.lower()[0]), np.uint32
        )
        word_ids = _hash_to_feature_index(span_hashes(lowercased, starts, ends))
        file_features = _compute_file_features(
            first_chars, char_classes[starts], bounds
        )[text_indices]

        shape_ids = _hash_to_feature_index(shape)
        columns = [
            *(np.roll(shape_ids, lag) for lag in (-1, 0, 1, 2)),
            *(np.roll(word_ids, lag) for lag in (-1, 0, 1, 2, 3)),
            _hash_to_feature_index(run_shape),
            _hash_to_feature_index(np.roll(run_shape, 1) * 2 + shape % 2),
            _hash_to_feature_index(run_shape * 64 + file_features),
        ]
        features = (
            np.stack(columns) + np.arange(_KINDS, dtype=np.int32)[:, None] * _RANGE
        ).T
        offsets = characters.bounds[text_indices]
        return cls(
            text_indices,
            starts - offsets,
            ends - offsets,
            np.flatnonzero(first_chars == ord("\n")),
            features,
        )


def _classify_character(character: str) -> int:
    if character in string.digits:
        return _DIGIT
    if character.isalnum():
        case = _UPPER if character.isupper() else _LOWER
        return case | (
            0
            if character in string.hexdigits
            else _BEYOND_HEX if character.isascii() else _FOREIGN
        )
    if character.isspace() and character != "\n":
        return 0
    return _JOINER if character in "+/_-" else _MARK


def _compute_shape_features(
    char_classes: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Encode each span's character classes, binned length and binned number of class transitions as one integer."""
    class_mask = np.bitwise_or.reduceat(char_classes & ~np.uint8(_MARK), starts).astype(
        np.int64
    )
    length_to_bin = np.searchsorted(
        _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), "right"
    )
    transitions_to_bin = np.searchsorted([1, 2, 4, 8], np.arange(9), "right")
    length_bin = length_to_bin.take(ends - starts, mode="clip")
    return (class_mask * 16 + length_bin) * 8 + transitions_to_bin.take(
        span_sums(transitions, starts, ends), mode="clip"
    )


def _compute_file_features(
    first_chars: np.ndarray, char_classes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Encode each text's density of assignments, of quotes, braces and semicolons, and of numbers, in four bins each."""
    symbol_masks = [
        np.isin(first_chars, list(map(ord, symbols)), kind="table")
        for symbols in ("=:", "\"'{};")
    ]
    features = np.zeros(len(bounds) - 1, np.int64)
    for mask in (*symbol_masks, char_classes == _DIGIT):
        density = np.add.reduceat(mask, bounds[:-1], dtype=np.int64) / np.diff(bounds)
        features = 4 * features + np.searchsorted([0.02, 0.06, 0.15], density)
    return features


def _hash_to_feature_index(values: np.ndarray) -> np.ndarray:
    return (mix64(values.view(np.uint64)) & np.uint64(_RANGE - 1)).astype(np.int32)
