"""A linear-chain conditional random field (CRF) for BIO tagging.

Each token is a row of feature indices. The score of a tag sequence is the sum of its emission weights
(per feature and tag) and its transition weights. Every sequence starts from the outside tag.
"""

from dataclasses import dataclass

import numpy as np

from floorwave.llm.optimise import minimise_adam

OUTSIDE, BEGIN, INSIDE = _TAGS = range(3)

_STEPS = 500
_BATCH_CHAINS = 128
_LEARNING_RATE = 0.1
_RIDGE = 2e-4


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters, indexed as ``weights[feature, tag]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        return sum(
            self.weights.take(column, axis=0) for column in np.moveaxis(features, -1, 0)
        )

    def decode(self, emissions: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for a token stream, with the tokens at ``boundaries`` tagged outside.

        ``boundaries`` must include the last token. A span can outscore the outside tag only if one of its tokens
        does, assuming the best transitions into and out of the span. Sequences with no such token skip Viterbi.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_gain = (
            relative_transitions.max(axis=0) + relative_transitions[:, OUTSIDE].max()
        )
        upper_bound = np.maximum(
            emissions[:, BEGIN] + max_gain[BEGIN],
            emissions[:, INSIDE] + max_gain[INSIDE],
        )
        tags = np.zeros(len(emissions), np.int8)
        for seq_idx in np.unique(
            np.searchsorted(
                boundaries, np.flatnonzero(upper_bound > emissions[:, OUTSIDE])
            )
        ):
            token_slice = slice(
                boundaries[seq_idx - 1] + 1 if seq_idx else 0, boundaries[seq_idx]
            )
            tags[token_slice] = viterbi(emissions[token_slice], self.transitions)
        return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tags for a sequence between two outside tokens. Ties go to the lower tag index."""
    incoming_transitions = transitions.T.tolist()
    scores, backpointers = [0.0, -np.inf, -np.inf], []
    for token_emissions in [*emissions.tolist(), [0.0] * len(_TAGS)]:
        outside, begin, inside = scores
        candidates = [
            (outside + a, begin + b, inside + c) for a, b, c in incoming_transitions
        ]
        best_scores = list(map(max, candidates))
        backpointers.append(bytes(map(tuple.index, candidates, best_scores)))
        scores = [
            score + emission for score, emission in zip(best_scores, token_emissions)
        ]
    tags = [OUTSIDE]
    for previous_tags in reversed(backpointers[1:]):
        tags.append(previous_tags[tags[-1]])
    return tags[:0:-1]


def train_crf_model(
    features: np.ndarray, tags: np.ndarray, feature_count: int
) -> CrfModel:
    """Maximise the L2-regularised likelihood of ``tags[sequence, token]`` given ``features[sequence, token]``."""
    weights = np.zeros((feature_count, len(_TAGS)), np.float32)
    if not len(tags):
        return CrfModel(weights, np.zeros((len(_TAGS), len(_TAGS))))
    is_used = np.bincount(features.ravel(), minlength=feature_count) > 0
    features, rng = (np.cumsum(is_used, dtype=np.int32) - 1)[
        features
    ], np.random.default_rng(0)

    def to_model(parameters: np.ndarray) -> CrfModel:
        return CrfModel(*np.split(parameters.reshape(-1, len(_TAGS)), [-len(_TAGS)]))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        batch = rng.integers(len(tags), size=_BATCH_CHAINS)
        return (
            loss_gradient(to_model(parameters), features[batch], tags[batch])
            + _RIDGE * parameters
        )

    compact_model = to_model(
        minimise_adam(
            compute_gradient,
            (is_used.sum() + len(_TAGS)) * len(_TAGS),
            _STEPS,
            _LEARNING_RATE,
        )
    )
    weights[is_used] = compact_model.weights
    return CrfModel(weights, compact_model.transitions)


def loss_gradient(
    model: CrfModel, features: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean negative log-likelihood (weights, then transitions) using forward-backward."""
    emissions = model.emissions(features).swapaxes(0, 1)
    exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    observed = np.eye(len(_TAGS))[np.vstack([np.full(len(tags), OUTSIDE), tags.T])]

    forward = observed.copy()
    backward = np.ones_like(exp_emissions)
    for t, potentials in enumerate(exp_emissions):
        predicted = forward[t] @ exp_transitions
        potentials /= (predicted * potentials).sum(axis=1, keepdims=True)
        forward[t + 1] = predicted * potentials
    for t in reversed(range(1, len(exp_emissions))):
        backward[t - 1] = (exp_emissions[t] * backward[t]) @ exp_transitions.T

    expected_transitions = exp_transitions * np.einsum(
        "tca,tcb->ab", forward[:-1], exp_emissions * backward
    )
    transition_grad = expected_transitions - np.einsum(
        "tca,tcb->ab", observed[:-1], observed[1:]
    )
    errors = (
        (forward[1:] * backward - observed[1:]).swapaxes(0, 1).reshape(-1, len(_TAGS))
    )
    weight_grads = [
        np.bincount(
            features.ravel(), tag_errors.repeat(features.shape[2]), len(model.weights)
        )
        for tag_errors in errors.T
    ]
    return np.vstack([np.column_stack(weight_grads), transition_grad]).ravel() / len(
        tags
    )
