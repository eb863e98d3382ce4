"""Tests for DartMinHash signatures and near-duplicate clustering, using all-pairs comparison as the reference."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from floorwave.llm import near_dedup, queries
from floorwave.llm.dart_minhash import compute_signatures
from floorwave.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from floorwave.llm.tables import read_corpus
from floorwave.llm.texts import Bags
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import collect_sorted


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingle_counts = {}
    inverted_index = defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        shingle_counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].add(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for group in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(group), 2)
    }:
        if (
            clusters[a] is not clusters[b]
            and 5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}".replace(".", "")
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.05, 1, 7.5, 4000])
@pytest.mark.parametrize("elements", [1, 6, 3000])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(scale, elements):
    weights = np.random.default_rng(elements).uniform(0.1, 2, (2, elements)) * scale
    bags = Bags(
        np.repeat([0, 2], elements),
        np.tile(np.arange(elements, dtype=np.uint64), 2),
        weights.ravel(),
        3,
    )
    signature_a, empty_signature, signature_b = compute_signatures(bags, 4096)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )
    single_bag = Bags(bags.owners[:elements], bags.elements[:elements], weights[0], 1)
    assert np.array_equal(
        signature_a, compute_signatures(single_bag, 4096)[0]
    ) and not np.any(signature_a == empty_signature)


@pytest.mark.parametrize("block_texts", [512, 7])
def test_clusters_match_brute_force(spark, many_partitions, block_texts):
    rng = Random(11)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 80)
    edit_chain = [random_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = edit_chain + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(6, 30))}" for _ in range(100)
    ]
    texts += (
        ["ho " * count for count in (84, 104, 130, 400)]
        + [random_text(rng, 50) for _ in range(30)]
        + edit_chain[:3]
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(block_texts=block_texts),
    )
    assert (
        dict(collect_sorted(clusters_df, "doc_id", "class_id")) == expected
        and 100 < len(set(expected.values())) < 280
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of texts sent to tiles in each comparison pass."""
    original_tiles, counts = near_dedup._tiles, []

    def spy_tiles(*args):
        counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    return counts


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, shipped):
    rng = Random(12)
    boilerplate = random_text(rng, 80)
    docs_df = make_documents_df(
        spark,
        ((doc_id, f"{boilerplate} {random_text(rng, 15)}") for doc_id in range(1500)),
    )
    assert cluster_near_duplicates(docs_df).where("class_size > 1").isEmpty()
    assert 1400 < shipped[0] < 6 * 1500 and shipped[1] == 0


def test_sampling_passes_reduce_comparisons_near_threshold_without_changing_clusters(
    spark, shipped, monkeypatch
):
    rng = Random(14)
    config = SimilarityConfig(block_texts=48)
    # With a fixed prefix and suffix, every edit changes five shingles, so no single pivot document is similar to all members.
    prefix = random_text(rng, 4)
    body = random_text(rng, 112)
    suffix = random_text(rng, 4)
    docs_df = make_documents_df(
        spark,
        (
            (
                doc_id,
                f"{prefix} {apply_random_edits(rng, body, 1 + doc_id % 2)} {suffix}",
            )
            for doc_id in range(3000)
        ),
    )
    clusters_with_sampling = collect_sorted(
        cluster_near_duplicates(docs_df, config), "doc_id", "class_id"
    )
    cost_with_sampling = sum(shipped[1:])
    monkeypatch.setattr(near_dedup, "_SCOUT_GROWTH", 3000)
    assert (
        collect_sorted(cluster_near_duplicates(docs_df, config), "doc_id", "class_id")
        == clusters_with_sampling
    )
    assert cost_with_sampling < shipped[-1] / 4


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    texts = dict(
        collect_sorted(read_corpus(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert dict(
        collect_sorted(queries.near_duplicates(spark, data_dir), "doc_id", "class_id")
    ) == brute_force_clusters(texts)


def test_edge_case_rows(spark):
    long_text = random_text(Random(13), 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Hi there"),
        (5, "Hi there"),
        (6, "hi, THERE!"),
    ]
    rows += [
        (None, "hi there"),
        (None, "alone"),
        (7, long_text),
        (8, f"new {long_text}"),
        (9, "b a"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "digest", "key"
    )
    assert collect_sorted(
        cluster_near_duplicates(docs_df), "doc_id", "class_id", "class_size"
    ) == [
        *[(None, None, 1), (None, 5, 4), (1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
        *[(5, 5, 4), (5, 5, 4), (6, 5, 4), (7, 7, 2), (8, 7, 2), (9, 9, 1)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        rows[index] for index in (8, 0, 2, 3, 4, 9, 11)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
