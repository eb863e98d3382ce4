"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

Subwords are the character 1- to 4-grams of lowercased words, including word boundaries. The model is trained
with stochastic gradient descent on a bounded sample, then scores each full text without a shuffle.

Embeddings are zero-initialised and the softmax has no bias, so text unlike the training data gets a uniform
distribution. Probabilities are calibrated by temperature scaling on a held-out set, and a text is rejected
when its calibrated probability is too low.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from unicodedata import category

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, map_from_arrays

from floorwave.llm.frames import (
    constant_array,
    broadcast_model,
    collect_training_sample,
    with_struct_fields,
)
from floorwave.llm.texts import Characters, map_texts

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maximum subwords per training step, sampled evenly across the text. Inference uses all subwords.
_SUBWORDS_PER_STEP = 384
_EPOCHS = 3
_LEAST_STEPS = 10_000
_LEARNING_RATE = 0.1
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Logits for a text with ``n`` subwords are scaled by ``sharpness * n / (n + short_text)``.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float
    short_text: float

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text."""
        return [
            (
                self._likeliest(ids)
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, ids in zip(texts, hash_subwords(texts))
        ]

    def _likeliest(self, ids: np.ndarray) -> tuple[str, float]:
        logits = _mean_embedding(self.embeddings, ids) @ self.output
        probabilities = _softmax(
            logits * self.sharpness * len(ids) / (len(ids) + self.short_text)
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled_df: DataFrame, *, sample_rows: int = 8000, max_languages: int = 500
) -> LanguageModel:
    """Train on ``text`` and ``lang`` using at most ``sample_rows`` rows, stratified evenly by language.

    Rows with a null language or no letters are ignored, and duplicates count once. Only the ``max_languages``
    most frequent labels are used. If there are no valid rows, the model has no languages.
    """
    counts_df = labelled_df.where("lang IS NOT NULL").groupBy("lang").count()
    lang_counts = dict(
        counts_df.orderBy(desc("count"), "lang").limit(max_languages).collect()
    )
    rates = [sample_rows / len(lang_counts) / count for count in lang_counts.values()]
    rate = map_from_arrays(
        constant_array(list(lang_counts), "string"), constant_array(rates, "double")
    )[col("lang")]
    example = map_texts(_build_examples, "count bigint, ids array<int>")
    sample = collect_training_sample(
        labelled_df, rate, sample_rows, lang=col("lang"), example=example
    ).flatten()
    sample = sample.filter(sample["example.count"].to_numpy() > 0)

    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    subword_ids = [np.asarray(ids.values) for ids in sample["example.ids"]]
    is_holdout = np.zeros(len(subword_ids), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True

    train_rows = np.flatnonzero(~is_holdout)
    holdout_rows = np.flatnonzero(is_holdout)
    embeddings, output_weights = _train_sgd(
        [subword_ids[row] for row in train_rows], labels[train_rows], len(languages)
    )
    logits = np.array(
        [
            _mean_embedding(embeddings, subword_ids[row]) @ output_weights
            for row in holdout_rows
        ]
    )
    temperature = _calibrate(
        logits, labels[holdout_rows], sample["example.count"].to_numpy()[holdout_rows]
    )
    return LanguageModel(languages.tolist(), embeddings, output_weights, *temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag to every row.

    Predictions depend only on ``text``. A row is rejected if its score is below ``min_score`` or less than 0.1
    above chance; ``lang_pred`` still holds the top prediction, with ties broken by language name. Null texts
    and texts with no letters get ``und`` with score 0. Duplicate rows are preserved. A model with no
    languages predicts ``und`` for every text and rejects none.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: get_model().predict(texts), "lang_pred string, score double"
    )
    threshold = (
        min(max(min_score, 1 / len(model.languages) + 0.1), 1) if model.languages else 0
    )
    return with_struct_fields(docs, prediction).withColumn(
        "rejected", col("score") < threshold
    )


def hash_subwords(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the hash bucket ids of each text's subwords."""
    characters = Characters.of(texts)
    letters = characters.mapped(
        lambda char: ord(char.lower()[0]) if category(char)[0] in "LM" else 0, np.uint32
    )
    # Every text ends with a boundary, so np.roll's wraparound also puts one before the first text in the batch.
    is_letter = [
        np.roll(letters, shift) > 0 for shift in range(_MAX_SUBWORD_LENGTH - 1)
    ]
    within_word = [
        is_letter[0],
        is_letter[0] | is_letter[1],
        *np.logical_and.accumulate(is_letter[1:]),
    ]
    hashes, buckets = np.ones_like(letters), []
    for _ in within_word:
        hashes = (
            np.roll(hashes ^ (hashes >> np.uint32(15)), 1) + letters
        ) * _HASH_MULTIPLIER
        buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
    return [
        np.concatenate(
            [
                ids[start:end][valid[start:end]]
                for ids, valid in zip(buckets, within_word)
            ]
        )
        for start, end in pairwise(characters.bounds.tolist())
    ]


def _build_examples(texts: Sequence[str]) -> list[tuple[int, np.ndarray]]:
    def sample_evenly(ids: np.ndarray) -> np.ndarray:
        return ids[
            np.linspace(0, len(ids) - 1, min(len(ids), _SUBWORDS_PER_STEP))
            .round()
            .astype(np.intp)
        ]

    return [
        (len(ids), sample_evenly(ids).astype(np.int32)) for ids in hash_subwords(texts)
    ]


def _mean_embedding(
    embeddings: np.ndarray, ids: np.ndarray, batch_size: int = 8192
) -> np.ndarray:
    total = np.zeros(embeddings.shape[1])
    for start in range(0, len(ids), batch_size):
        vectors = embeddings.take(ids[start : start + batch_size], axis=0)
        total += np.ones(len(vectors), np.float32) @ vectors
    return total / len(ids)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    subword_ids: list[np.ndarray], labels: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights, one example per step, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_languages)
    ).astype(np.float32)
    features = [np.unique(ids, return_counts=True) for ids in subword_ids]
    features = [
        (ids, (counts / counts.sum()).astype(np.float32)) for ids, counts in features
    ]
    num_steps = max(_EPOCHS * len(subword_ids), _LEAST_STEPS) if subword_ids else 0
    for step in range(num_steps):
        row = rng.integers(len(subword_ids))
        ids, frequencies = features[row]
        vectors = embeddings[ids]
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights)
        error[labels[row]] -= 1
        error *= _LEARNING_RATE * (1 - step / num_steps)
        # Normalise the update so the change in the mean embedding is independent of the number of subwords.
        embeddings[ids] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(hidden, error)
    return embeddings, output_weights


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, subword_counts: np.ndarray
) -> tuple[float, float]:
    """Grid-search ``sharpness`` and ``short_text`` to minimise cross-entropy, with Platt-style label smoothing."""
    if not len(labels):
        return 1.0, 0.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def cross_entropy(temperature: tuple[float, float]) -> float:
        sharpness, short_text = temperature
        probabilities = _softmax(
            logits
            * (sharpness * subword_counts / (subword_counts + short_text))[:, None]
        )
        return -(targets * np.log(probabilities + 1e-300)).sum()

    return min(
        product(np.geomspace(1 / 8, 4, 21).tolist(), (0.0, 4.0, 16.0, 64.0)),
        key=cross_entropy,
    )
