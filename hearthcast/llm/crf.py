"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from hearthcast.llm.arrays import offsets, owners, concat_ranges
from hearthcast.llm.optimise import minimise


class LabelledSequence(NamedTuple):
    """A training sequence. Each item has features, the type of its link to the previous item, and a label."""

    features: Sequence[Sequence[str]]
    links: Sequence[int]
    labels: Sequence[bool]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward on concatenated sequences, vectorized across sequences at each time step.

    ``scores[i]`` is item i's emission score for a true label, and ``transitions[i, a, b]`` is its
    transition score from label a to label b.

    Returns:
        The sum of the sequences' log partition functions, each item's marginal probability of a true label,
        and its pairwise transition marginals, which are 0 for the first item of a sequence.
    """
    position = concat_ranges(0, lengths)
    seq_ids = owners(lengths)
    steps = np.split(
        np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))
    )[1:-1]
    emissions = np.column_stack([np.zeros_like(scores), scores])
    log_potentials = transitions + emissions[:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for items in steps:
        forward[items] = np.logaddexp.reduce(
            forward[items - 1, :, None] + log_potentials[items], axis=1
        )
    for items in reversed(steps):
        backward[items - 1] = np.logaddexp.reduce(
            log_potentials[items] + backward[items, None, :], axis=2
        )

    log_z = np.logaddexp.reduce(forward[offsets(lengths)[1:] - 1], axis=1)
    backward_norm = backward - log_z[seq_ids, None]
    pair_marginals = np.zeros_like(transitions)
    non_initial = np.flatnonzero(position)
    pair_marginals[non_initial] = np.exp(
        forward[non_initial - 1, :, None]
        + log_potentials[non_initial]
        + backward_norm[non_initial, None, :]
    )
    return log_z.sum(), np.exp(forward + backward_norm)[:, 1], pair_marginals


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted linear-chain CRF.

    Attributes:
        weights: each feature's contribution to an item's emission score for a true label.
        moves: transition scores, indexed by link type, previous label and current label.
    """

    weights: dict[str, float]
    moves: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        sequences: Iterable[LabelledSequence],
        n_link_types: int,
        penalty: float = 0.3,
    ) -> Self:
        """Fit the model by maximizing the regularized log-likelihood of the labels."""
        sequences = [seq for seq in sequences if seq.labels]
        if not sequences:
            raise ValueError("there is nothing to learn from")
        item_features = [features for seq in sequences for features in seq.features]
        feature_names, feature_ids = np.unique(
            [name for features in item_features for name in features],
            return_inverse=True,
        )
        item_ids = owners([len(features) for features in item_features])
        lengths = np.array([len(seq.labels) for seq in sequences])
        link_types = np.concatenate([seq.links for seq in sequences])
        labels = np.concatenate([seq.labels for seq in sequences]).astype(int)
        non_initial = np.flatnonzero(concat_ranges(0, lengths))
        transition_ids = (4 * link_types[:, None] + np.arange(4)).ravel()
        transition_counts = np.bincount(
            4 * link_types[non_initial]
            + 2 * labels[non_initial - 1]
            + labels[non_initial],
            minlength=4 * n_link_types,
        )
        observed = np.append(
            np.bincount(feature_ids, labels[item_ids]), transition_counts
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.bincount(item_ids, params[feature_ids], len(item_features))
            log_z, marginals, pair_marginals = compute_marginals(
                scores,
                params[len(feature_names) :].reshape(-1, 2, 2)[link_types],
                lengths,
            )
            expected = np.append(
                np.bincount(feature_ids, marginals[item_ids]),
                np.bincount(transition_ids, pair_marginals.ravel(), 4 * n_link_types),
            )
            return log_z - params @ observed, expected - observed

        fitted_params = minimise(objective, len(observed), penalty)
        return cls(
            dict(zip(feature_names.tolist(), fitted_params.tolist())),
            fitted_params[len(feature_names) :].reshape(-1, 2, 2).tolist(),
        )

    def score(self, features: Iterable[str]) -> float:
        """Return an item's emission score for a true label. Features not seen in training contribute zero."""
        return sum(self.weights.get(name, 0.0) for name in features)

    def decode(self, scores: Sequence[float], link_types: Sequence[int]) -> list[bool]:
        """Return the most probable label sequence using the Viterbi algorithm. Ties resolve to false."""
        if not scores:
            return []
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score, link_type in zip(scores[1:], link_types[1:]):
            (stay_false, false_to_true), (true_to_false, stay_true) = self.moves[
                link_type
            ]
            to_false = (best_false + stay_false, best_true + true_to_false)
            to_true = (best_false + false_to_true, best_true + stay_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + score
        labels = [best_true > best_false]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]
