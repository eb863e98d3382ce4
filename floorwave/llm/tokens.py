"""Tokenise documents and split them into sequences, using a public byte-level BPE vocabulary."""

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from floorwave.llm.texts import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern: byte-level BPE merges bytes only within a single match.
_PRETOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern above overflows the regex engine's stack on about a million spaces, so long runs are encoded in chunks.
_SPACE_RUN_THRESHOLD = 100_000
_LONG_SPACE_RUN_PATTERN = re.compile(rf"(?<!\s)\s{{{_SPACE_RUN_THRESHOLD},}}")


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Load a BPE ranks file, by default from ``TOKENIZER_DIR``. The end-of-text token gets the next unused ID."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give the path of a vocabulary, or set TOKENIZER_DIR to where {DEFAULT_VOCABULARY} is."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        Path(path).stem,
        pat_str=_PRETOKENISE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def tokenise_documents(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    max_length: int,
    *,
    with_tokens: bool = True,
) -> DataFrame:
    """Return one row per sequence: ``doc_id``, zero-based ``piece``, ``first_token``, ``n_tokens`` and ``tokens``.

    Each text is tokenised, terminated with an end-of-text token and split into chunks of at most ``max_length``.
    Nothing is truncated, and a null or empty text yields a single one-token sequence. Duplicate rows yield
    duplicate sequences. If ``with_tokens`` is false, the token IDs are omitted; they can be recomputed from
    the text, ``first_token`` and ``n_tokens``.
    """
    if max_length < 1:
        raise ValueError("A sequence must have room for at least one token.")
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def tokenise_and_chunk(text: str) -> list[tuple]:
        tokens = _encode(broadcast_encoding.value, text)
        chunks = (
            tokens[start : start + max_length]
            for start in range(0, len(tokens), max_length)
        )
        return [
            (i, i * max_length, len(chunk), chunk if with_tokens else None)
            for i, chunk in enumerate(chunks)
        ]

    chunks_col = map_texts(
        lambda texts: [tokenise_and_chunk(text) for text in texts],
        "array<struct<piece int, first_token bigint, n_tokens int, tokens array<int>>>",
    )
    sequences = docs.select("doc_id", inline(chunks_col))
    return sequences if with_tokens else sequences.drop("tokens")


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    long_runs = (
        _LONG_SPACE_RUN_PATTERN.finditer(text)
        if len(text) >= _SPACE_RUN_THRESHOLD
        else ()
    )
    split_points = [
        offset
        for run in long_runs
        for offset in range(*run.span(), _SPACE_RUN_THRESHOLD)
    ]
    tokens = []
    for start, end in pairwise([0, *split_points, len(text)]):
        tokens += encoding.encode_ordinary(text[start:end])
    tokens.append(encoding.eot_token)
    return tokens
