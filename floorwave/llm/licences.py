"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

Canonicalisation removes the differences between copies of a licence: case, whitespace, line wrapping,
punctuation, comment markers, list numbers, copyright lines and spelling variants. Each paragraph and line
is looked up as well as the full text, since a notice is usually a small part of a file. The lookup is a
single hash join, after which only one row per document plus its matches are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    xxhash64,
)

from floorwave.llm.frames import let
from floorwave.runtime import alias_columns

# Broadcast catalogues with up to this many digests (about 30 MB); larger ones use a shuffle join.
BROADCAST_DIGESTS = 200_000

# Maps spelling variants found in licence texts to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches indentation and comment markers before the first word of a line.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = r"(?:copyright\h*+(?:\(c\)|©|\d|[<\[])|©|\(c\)\h*+\d{4})[^\n]*+"
_RIGHTS_RESERVED_PATTERN = rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved\b{_LINE_PREFIX_PATTERN}(?![^\n]))?"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)]\h++(?=\p{L})"
_IGNORED_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_NUMBER_PATTERN})"
_NON_WORD_PATTERN = r"[^a-z0-9\n&+\p{L}\p{N}]++"


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``digest``, ``licence`` and ``licences``.

    ``catalogue`` must have ``licence`` and ``text`` columns. ``digest`` is the SHA-256 of the full canonical text
    and ``licence`` is its catalogue match, or null. ``licences`` is the sorted list of all matches, including
    paragraph and line matches. If several licences share a canonical text, the name that sorts first is used.
    Null texts are treated as empty, and an empty canonical text never matches. Rows with the same id and text
    are deduplicated.
    """
    lookup_df = (
        catalogue.select(
            "licence",
            replace(canonicalise_text(col("text")), lit("\n")).alias("wording"),
        )
        .where("wording != '' AND licence IS NOT NULL")
        .groupBy(sha2("wording", 256).alias("digest"))
        .agg(*alias_columns(name="min(licence)"))
    )
    lookup_df = (
        broadcast(lookup_df) if catalogue.count() <= BROADCAST_DIGESTS else lookup_df
    )
    digests = let(canonicalise_text(col("text")), _compute_digests)
    return (
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), digests.alias("digests")
        )
        .select(
            "doc_id", "text_hash", posexplode_outer("digests").alias("part", "digest")
        )
        .join(lookup_df, "digest", "left")
        .where("part = 0 OR name IS NOT NULL")
        .groupBy("doc_id", "text_hash")
        .agg(
            *alias_columns(
                digest="max(digest) FILTER (WHERE part = 0)",
                licence="max(name) FILTER (WHERE part = 0)",
                licences="sort_array(collect_set(name))",
            )
        )
        .drop("text_hash")
    )


def canonicalise_text(text: Column) -> Column:
    """Return the canonical form of a text, preserving line breaks."""
    lowercased = concat(lit("\n"), lower(coalesce(text, lit(""))))
    stripped = regexp_replace(
        regexp_replace(lowercased, _IGNORED_PATTERN, "\n"), _NON_WORD_PATTERN, ""
    )
    # Spaces are already stripped, so the words of a multi-word variant are adjacent or separated by a line break.
    spellings = {
        old.replace(" ", sep): new.replace(" ", sep)
        for old, new in _SPELLING_VARIANTS.items()
        for sep in ("", "\n")
    }
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), spellings.items(), stripped
    )


def _compute_digests(lines: Column) -> Column:
    """Return the digest of the full text, followed by the digests of its paragraphs and lines."""
    unwrapped = transform(
        concat(array(lines), split(lines, "\n\n")),
        lambda part: replace(part, lit("\n")),
    )
    return transform(
        array_distinct(concat(unwrapped, split(lines, "\n"))),
        lambda part: sha2(part, 256),
    )
