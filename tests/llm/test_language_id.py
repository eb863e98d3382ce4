"""Tests for language identification, including rejected predictions."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from floorwave.llm import queries
from floorwave.llm.language_id import (
    LanguageModel,
    identify_languages,
    hash_subwords,
    train_language_model,
)
from floorwave.llm.tables import read_corpus
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def make_labelled_df(spark, rows):
    return make_documents_df(spark, rows, lang=pa.string())


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(18)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=1500)
    rows = [
        (random_text(rng, rng.randint(1, 60), language), language)
        for language in languages
    ]
    rows += [(None, "dd"), ("123", "dd"), ("eau oi", None), *[("sch ung", "aa")] * 700]
    return train_language_model(
        make_labelled_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]),
        sample_rows=900,
    )


def test_subwords_are_character_ngrams_with_word_boundaries():
    subword_ids = hash_subwords(["Abc", "", "7 abc!", "a", "abc abc"])
    assert [len(ids) for ids in subword_ids] == [3 + 4 + 3 + 2, 0, 12, 1 + 2 + 1, 24]
    assert len(set(subword_ids[0])) == 12 and set(subword_ids[0]) == set(
        subword_ids[2]
    ) == set(subword_ids[4])
    assert np.array_equal(subword_ids[3], hash_subwords(["a"])[0])


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    predictions_df = queries.language_predictions(spark, data_dir)
    assert predictions_df.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.where("held_out").join(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, mean_score, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))"
    ).first()
    assert (
        accuracy > 0.98 and abs(mean_score - accuracy) < 0.03 and rejection_rate < 0.02
    )


def test_edge_case_rows(spark, model):
    mixed_language_text = f"{random_text(Random(19), 3000, 'aa')} {random_text(Random(19), 300_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 🙂"),
        (4, "Это совсем другой язык, 漢字"),
        (5, mixed_language_text),
    ]
    rows += [
        (6, "SCHUNG BEREIN GEZT"),
        (6, "SCHUNG BEREIN GEZT"),
        (None, "kalomi naru"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "lang"), model
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert collect_sorted(
        predictions_df.where("NOT rejected"), "doc_id", "lang_pred"
    ) == [(None, "aa"), (5, "cc"), *[(6, "bb")] * 2]
    *no_letter_rows, unseen_script_row = collect_sorted(
        predictions_df.where("rejected"), "doc_id", "lang_pred", "score"
    )
    assert (
        no_letter_rows == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
        and unseen_script_row[1] in model.languages
    )


def test_two_language_model_rejects_unseen_script_but_accepts_mixed_text(spark):
    rng = Random(22)
    training_rows = [
        (doc_id, random_text(rng, 20, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 100)
    ]
    test_rows = [
        (1, "Это совсем другой язык"),
        (2, f"{random_text(rng, 300, 'aa')} {random_text(rng, 100, 'bb')}"),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, test_rows),
        train_language_model(make_labelled_df(spark, training_rows)),
    )
    assert collect_sorted(predictions_df, "doc_id", "rejected") == [
        (1, True),
        (2, False),
    ]


def test_training_does_not_depend_on_partitioning(spark):
    rng = Random(20)
    training_df = make_labelled_df(
        spark,
        [
            (doc_id, random_text(rng, 9, language), language)
            for doc_id, language in enumerate(["aa", "bb"] * 20)
        ],
    )
    model_a, model_b = (
        train_language_model(training_df.repartition(num_partitions))
        for num_partitions in (1, 7)
    )
    assert (
        np.array_equal(model_a.embeddings, model_b.embeddings)
        and model_a.sharpness == model_b.sharpness
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([(1, "ka", None)], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))],
)
def test_insufficient_training_data(spark, rows, expected):
    model = train_language_model(make_labelled_df(spark, rows))
    assert collect_sorted(
        identify_languages(make_documents_df(spark, [(1, "lo")]), model)
    ) == [(1, "lo", *expected, False)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
