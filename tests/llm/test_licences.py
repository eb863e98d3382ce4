"""Canonical forms and the lookup of known licences. The copyright holders are made up for the test."""

import hashlib
import textwrap

import pytest

from floorwave.llm import licences, queries
from floorwave.llm.licence_catalogue import LICENCE_TEXTS, build_licence_catalogue
from floorwave.llm.licences import scan_licences
from floorwave.llm.tables import read_corpus
from tests.llm.support import (
    assert_native_plan,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted

MIT = LICENCE_TEXTS["MIT"][0]
BSD = LICENCE_TEXTS["BSD-3-Clause"][0]


def scanned(spark, texts: list[str], *columns: str) -> list[tuple]:
    matches_df = scan_licences(
        make_documents_df(spark, enumerate(texts)), build_licence_catalogue(spark)
    )
    return [row[1:] for row in collect_sorted(matches_df, "doc_id", *columns)]


def test_recognises_known_licences_regardless_of_line_wrapping(spark):
    cases = [
        (
            name,
            textwrap.indent(
                "\n".join(textwrap.fill(line, width) for line in text.split("\n")),
                prefix,
            ),
        )
        for name, texts in LICENCE_TEXTS.items()
        for text in texts
        for width, prefix in zip(range(20, 100), [" * ", "# ", ""] * 30)
    ]
    assert scanned(spark, [text for _, text in cases], "licence") == [
        (name,) for name, _ in cases
    ]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    variants = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Example Ltd.\r\n{MIT.upper()}": "MIT",
        "© Someone\n"
        + MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        f"/* Copyright 1999-2031, A. Person\n * All rights reserved.\n{BSD} */": "BSD-3-Clause",
        BSD.replace("copyright holder", "copyright\nowner")
        .replace("1.", "a)")
        .replace("2.", "*"): "BSD-3-Clause",
    }
    assert scanned(spark, list(variants), "licence") == [
        (name,) for name in variants.values()
    ]


def test_modified_wording_does_not_match(spark):
    modified_texts = [
        MIT.replace("without restriction", "with restriction"),
        MIT + "Not for resale.",
        MIT[:-12],
    ]
    notices = [
        "Not licensed under the MIT License.",
        "Licensed under the Apache License, Version 1.0.",
    ]
    assert (
        scanned(spark, modified_texts + notices, "licence", "licences")
        == [(None, [])] * 5
    )


def test_lists_notices_embedded_in_file(spark):
    header = textwrap.indent(LICENCE_TEXTS["GPL-3.0-or-later"][0], "// ")
    text = f"{header}//\nint main() {{}}\n// SPDX-License-Identifier: MIT\nreturn;\nLicensed under CC BY-NC 4.0."
    assert scanned(spark, [text], "licence", "licences") == [
        (None, ["CC-BY-NC-4.0", "GPL-3.0-or-later", "MIT"])
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_edge_case_rows_and_catalogue_with_either_join_strategy(
    spark, many_partitions, monkeypatch, limit, join
):
    monkeypatch.setattr(licences, "BROADCAST_DIGESTS", limit)
    catalogue_rows = [
        ("b", "Free!"),
        ("a", "free"),
        ("blank", "..."),
        ("none", None),
        (None, "x"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "FREE"),
        (3, "FREE"),
        (None, "x"),
        (4, "- " * 10**6 + "\n" * 10**5 + "x\nfree"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "digest", "part")
    matches_df = scan_licences(
        docs_df, spark.createDataFrame(catalogue_rows, "licence string, text string")
    )
    expected = [
        (None, "x", None, []),
        (1, "", None, []),
        (2, "", None, []),
        (3, "free", "a", ["a"]),
    ]
    expected.append((4, "xfree", None, ["a"]))
    assert collect_sorted(matches_df) == [
        (doc_id, hashlib.sha256(canonical_text.encode()).hexdigest(), *rest)
        for doc_id, canonical_text, *rest in expected
    ]
    assert join in get_executed_plan(matches_df)


def test_job_has_native_plan_and_finds_notices_in_sample_corpus(spark, data_dir):
    matches_df = queries.licence_matches(spark, data_dir)
    docs_df = read_corpus(spark, data_dir, "documents")
    assert_native_plan(matches_df)
    expected_ids = collect_sorted(
        docs_df.where("text RLIKE '(?i)licensed under|released under|rights reserved'"),
        "doc_id",
    )
    assert (
        collect_sorted(matches_df.where("size(licences) > 0"), "doc_id")
        == expected_ids
        != []
    )
    assert matches_df.count() == docs_df.count()
