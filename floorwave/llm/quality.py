"""Text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The unlabelled data is a mixture in which a fraction ``prior`` resembles the trusted (positive) texts. The
loss on negatives can therefore be estimated as the loss on unlabelled texts minus ``prior`` times the loss
on trusted texts. This estimate is clamped at zero (Kiryo et al., 2017). The class prior comes from best bin
estimation on a cross-fitted positive-versus-unlabelled classifier (Garg et al., 2021).

The model is additive and piecewise linear in language-independent, document-level statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from unicodedata import category

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from floorwave.llm.frames import collect_training_sample, with_struct_fields
from floorwave.llm.optimise import minimise_adam
from floorwave.llm.texts import Characters, Words, map_texts, span_sums

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_BREAK, _PAUSE, _EXCLAMATION, _SYMBOL = _KINDS = (
    range(8)
)
_PUNCTUATION = ".,;:'\"()-–—‘’“”«»…。，、；："
_EXCLAMATIONS = "!?¡¿！？"

# Knots of the piecewise linear model, on the arcsinh scale of statistics standardised against the trusted texts.
_KNOTS = np.array([1.0, 1.5, 2.0, 2.5])
_STEPS, _LEARNING_RATE, _RIDGE = 400, 0.1, 1.0


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier.

    ``centre`` and ``spread`` are the location and scale of the trusted texts' statistics. ``prior`` is the
    estimated fraction of high-quality texts.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is high quality. Empty and whitespace-only texts score 0."""
        scores = _sigmoid(
            _build_hinge_basis(compute_text_statistics(texts), self.centre, self.spread)
            @ self.weights
        )
        return np.where([not text or text.isspace() for text in texts], 0.0, scores)


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    *,
    sample_rows: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Train on the full text of up to ``sample_rows`` documents from each input, counting duplicates once.

    ``prior`` is estimated if not provided. If either input is empty, every non-blank text scores 0.5.
    """
    x_pos, x_unlabelled = (
        _sample_text_statistics(docs, sample_rows) for docs in (trusted, unlabelled)
    )
    if not len(x_pos) or not len(x_unlabelled):
        centre = np.zeros(x_pos.shape[1])
        spread = np.ones(x_pos.shape[1])
        return QualityModel(
            centre,
            spread,
            np.zeros(_build_hinge_basis(x_pos, centre, spread).shape[1]),
            0.5,
        )
    low, centre, high = np.quantile(x_pos, [0.16, 0.5, 0.84], axis=0)
    spread = np.maximum((high - low) / 2, 0.02)
    x_pos = _build_hinge_basis(x_pos, centre, spread)
    x_unlabelled = _build_hinge_basis(x_unlabelled, centre, spread)
    prior = estimate_prior(x_pos, x_unlabelled) if prior is None else prior
    return QualityModel(
        centre, spread, minimise_pu_risk(x_pos, x_unlabelled, prior), prior
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 that depends only on the row's text. Null, empty and blank texts score 0."""
    return with_struct_fields(
        docs, struct(map_texts(model.score, "double").alias("score"))
    )


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute character class fractions, word count, word length and repetition features for each text."""
    characters = Characters.of(texts)
    char_classes = characters.mapped(_classify_character, np.uint8)
    text_lengths = np.diff(characters.bounds)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_KINDS), text_lengths) + char_classes
    )
    fractions = (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS)).reshape(
            -1, len(_KINDS)
        )
        / text_lengths[:, None]
    )

    words = Words.of(characters)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    mean_length, short_ratio, long_ratio = (
        span_sums(values, words.bounds[:-1], words.bounds[1:]) / word_counts
        for values in (words.lengths, words.lengths <= 3, words.lengths >= 12)
    )
    repetition = []
    for bags in map(words.shingles, (1, 3)):
        total = np.maximum(bags.totals(), 1)
        repetition.append(np.bincount(bags.owners, bags.weights - 1, bags.size) / total)
        repetition.append(
            np.sqrt(
                np.bincount(bags.owners, bags.weights * (bags.weights - 1), bags.size)
            )
            / total
        )
    return np.column_stack(
        [
            np.sqrt(fractions),
            np.log(word_counts),
            np.log1p(mean_length),
            short_ratio,
            long_ratio,
            *repetition,
        ]
    )


def minimise_pu_risk(
    x_pos: np.ndarray, x_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the linear weights that minimise the non-negative PU risk under logistic loss."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_logits = x_pos @ weights
        unlabelled_logits = x_unlabelled @ weights
        neg_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        neg_grad = _sigmoid(unlabelled_logits) @ x_unlabelled / len(
            x_unlabelled
        ) - prior * _sigmoid(pos_logits) @ x_pos / len(x_pos)
        pos_grad = -prior * _sigmoid(-pos_logits) @ x_pos / len(x_pos)
        return (
            pos_grad + neg_grad * (neg_risk > 0) + _ridge_gradient(weights, len(x_pos))
        )

    return minimise_adam(compute_gradient, x_pos.shape[1], _STEPS, _LEARNING_RATE)


def estimate_prior(x_pos: np.ndarray, x_unlabelled: np.ndarray) -> float:
    """Estimate the class prior: the fraction of unlabelled rows that are positive.

    The fraction of unlabelled rows above any score threshold is at least the prior times the fraction of
    positive rows above it. The estimate is their ratio at the threshold with the lowest upper confidence bound.
    """
    if min(len(x_pos), len(x_unlabelled)) < 2:
        return 0.5
    pos_scores = np.empty(len(x_pos))
    unlabelled_scores = np.empty(len(x_unlabelled))
    for train, test in (
        (slice(0, None, 2), slice(1, None, 2)),
        (slice(1, None, 2), slice(0, None, 2)),
    ):
        weights = _fit_logistic_regression(x_pos[train], x_unlabelled[train])
        pos_scores[test], unlabelled_scores[test] = (
            x_pos[test] @ weights,
            x_unlabelled[test] @ weights,
        )
    pos_above, unlabelled_above = (
        1 - np.searchsorted(np.sort(scores), pos_scores) / len(scores)
        for scores in (pos_scores, unlabelled_scores)
    )
    margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * len(rows))) for rows in (x_pos, x_unlabelled)
    )
    best_index = np.argmin((unlabelled_above + margin) / pos_above)
    return float(
        np.clip(unlabelled_above[best_index] / pos_above[best_index], 0.01, 0.99)
    )


def _fit_logistic_regression(x_pos: np.ndarray, x_unlabelled: np.ndarray) -> np.ndarray:
    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        grad = _sigmoid(x_unlabelled @ weights) @ x_unlabelled / len(
            x_unlabelled
        ) - _sigmoid(-x_pos @ weights) @ x_pos / len(x_pos)
        return grad + _ridge_gradient(weights, len(x_pos))

    return minimise_adam(compute_gradient, x_pos.shape[1], _STEPS, _LEARNING_RATE)


def _sample_text_statistics(docs: DataFrame, limit: int) -> np.ndarray:
    statistics = map_texts(
        lambda texts: list(compute_text_statistics(texts)), "array<double>"
    )
    sample = collect_training_sample(
        docs, limit / max(docs.count(), 1), limit, statistics=statistics
    )
    return np.array(sample["statistics"].to_pylist()).reshape(
        -1, compute_text_statistics([""]).shape[1]
    )


def _build_hinge_basis(
    statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Build a design matrix with an intercept and upper and lower hinge features for each statistic and knot."""
    scaled = np.arcsinh((statistics - centre) / spread)
    hinges = [
        np.maximum(sign * scaled - knot, 0) for sign in (1, -1) for knot in _KNOTS
    ]
    return np.column_stack([np.ones(len(statistics)), *hinges])


def _ridge_gradient(weights: np.ndarray, num_rows: int) -> np.ndarray:
    return np.concatenate([[0], weights[1:] * _RIDGE / num_rows])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _classify_character(character: str) -> int:
    if category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character.isnumeric():
        return _DIGIT
    return (
        _PAUSE
        if character in _PUNCTUATION
        else _EXCLAMATION if character in _EXCLAMATIONS else _SYMBOL
    )
