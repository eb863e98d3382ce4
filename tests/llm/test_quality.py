"""Tests for the positive-unlabelled (PU) quality classifier trained on trusted and unlabelled texts."""

from random import Random

import numpy as np
import pytest

from floorwave.llm import queries
from floorwave.llm.quality import (
    estimate_prior,
    minimise_pu_risk,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from floorwave.llm.tables import read_corpus
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import collect_sorted


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_class_prior_and_negative_class(prior):
    rng = np.random.default_rng(5)

    def make_features(is_positive: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(is_positive)),
                rng.normal(3 * is_positive[:, None] - 1.5, 1, (len(is_positive), 3)),
            ]
        )

    is_positive = rng.random(4000) < prior
    positive = make_features(np.ones(2000))
    unlabelled = make_features(is_positive)
    estimated_prior = estimate_prior(positive, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (unlabelled @ minimise_pu_risk(positive, unlabelled, estimated_prior) > 0)
            == is_positive
        )
        > 0.97
    )


def test_statistics_cover_full_text_and_are_independent_of_batching():
    texts = [
        "",
        "a b a b",
        random_text(Random(6), 3000),
        random_text(Random(6), 3000) + " $$$" * 500,
        "漢字。\x00",
    ]
    batch_stats = compute_text_statistics(texts)
    assert np.array_equal(
        batch_stats, np.vstack([compute_text_statistics([text]) for text in texts])
    )
    assert np.isfinite(batch_stats).all() and not np.allclose(
        batch_stats[2], batch_stats[3]
    )


def test_predicts_held_out_labels(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert scored_df.count() == read_corpus(spark, data_dir, "documents").count()
    held_out_df = scored_df.where("held_out").join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_sorted(held_out_df.groupBy("quality").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.1


def test_edge_case_rows(spark):
    rng = Random(7)
    clean_texts = [random_text(rng, rng.randint(40, 400)) for _ in range(400)]
    noisy_texts = [random_text(rng, 100).replace(" ", "### ") for _ in range(100)]
    trusted_df = make_documents_df(spark, enumerate([*clean_texts[:200], None, ""]))
    model = train_quality_model(
        trusted_df,
        make_documents_df(
            spark, enumerate(clean_texts[200:] + noisy_texts + noisy_texts[:1] * 300)
        ),
    )
    assert model.prior == pytest.approx(2 / 3, abs=0.07)

    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean_texts[0]),
        (4, clean_texts[0]),
        (None, clean_texts[0]),
        (5, noisy_texts[0] * 3000),
    ]
    scores = collect_sorted(
        score_quality(
            with_conflicting_columns(make_documents_df(spark, rows), "score"), model
        ),
        "doc_id",
        "score",
    )
    assert [round(score) for _, score in scores] == [1, 0, 0, 0, 1, 1, 0]
    assert scores[0][1] == pytest.approx(scores[4][1], abs=1e-12) and scores[1][1] == 0


def test_scores_are_neutral_without_trusted_texts(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "words")])
    model = train_quality_model(empty_df, docs_df)
    assert collect_sorted(score_quality(docs_df, model), "score") == [(0.5,)]
    assert score_quality(empty_df, train_quality_model(docs_df, docs_df)).isEmpty()
