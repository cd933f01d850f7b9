"""A linear-chain conditional random field that labels lines as content or boilerplate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import sigmoid
from tillwatch.llm.descent import Adam

CONTENT, BOILERPLATE, UNKNOWN = 0, 1, -1

# Training splits documents into fixed-length segments, which are processed as one batch.
_SEGMENT_LINES = 16


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. A label sequence is scored as the sum of its emission and transition scores.

    Attributes:
        weights: feature weights for the emission score of each line labelled boilerplate.
        transitions: the score for each pair of consecutive labels, indexed by (current, next).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, emissions: Sequence[float]) -> list[int]:
        """Decode a document's best label sequence from ``features @ weights``. Ties go to content."""
        if not emissions:
            return []
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        content_score = 0.0
        boilerplate_score = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            content_paths = content_score + stay_content, boilerplate_score + to_content
            boilerplate_paths = (
                content_score + to_boilerplate,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (
                    int(content_paths[1] > content_paths[0]),
                    int(boilerplate_paths[1] > boilerplate_paths[0]),
                )
            )
            content_score = max(content_paths)
            boilerplate_score = max(boilerplate_paths) + emission
        labels = [int(boilerplate_score > content_score)]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    documents: Sequence[np.ndarray],
    n_features: int,
    n_steps: int = 120,
    l2_penalty: float = 0.1,
) -> LineModel:
    """Fit a CRF to documents with one row per line, holding its features followed by its label.

    Labels may be ``UNKNOWN``. Training maximises the marginal likelihood of the known labels, so
    the gradient is the difference between the model's unconstrained expectations and its
    expectations with the known labels clamped.
    """
    model = LineModel(np.zeros(n_features), np.zeros((2, 2)))
    segments = [
        lines[start : start + _SEGMENT_LINES]
        for lines in documents
        for start in range(0, len(lines), _SEGMENT_LINES)
    ]
    padded = np.zeros((_SEGMENT_LINES, len(segments), n_features + 1))
    mask = np.zeros(padded.shape[:2], bool)
    for i, lines in enumerate(segments):
        padded[: len(lines), i], mask[: len(lines), i] = lines, True
    features = padded[..., :-1].copy()
    labels = padded[..., -1]
    allowed_labels = np.stack([labels != BOILERPLATE, labels != CONTENT], axis=1)

    optimiser = Adam([model.weights, model.transitions], rate=0.3)
    for step in range(n_steps):
        probs = sigmoid((features @ model.weights).clip(-30, 30))
        potentials = np.stack([1 - probs, probs], axis=1)
        transition_potentials = np.exp(model.transitions)
        free_marginals, free_counts = _forward_backward(
            potentials, transition_potentials, mask
        )
        clamped_marginals, clamped_counts = _forward_backward(
            potentials * allowed_labels, transition_potentials, mask
        )
        weights_grad = (
            np.tensordot(free_marginals - clamped_marginals, features)
            + l2_penalty * model.weights
        )
        transitions_grad = free_counts - clamped_counts + l2_penalty * model.transitions
        optimiser.step([weights_grad, transitions_grad], pace=1 - step / n_steps)
    return model


def _forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each line's marginal probability of boilerplate and the expected transition counts.

    ``potentials`` has axes (line position, label, segment). ``mask`` is false for padding.
    """

    def normalise(values: np.ndarray, axis: int | tuple[int, ...] = 0) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for pos in range(1, len(mask)):
        forward[pos] = normalise(
            transition_potentials.T @ forward[pos - 1] * potentials[pos]
        )
    for pos in range(len(mask) - 1, 0, -1):
        message = normalise(transition_potentials @ (potentials[pos] * backward[pos]))
        backward[pos - 1] = np.where(mask[pos], message, 1)
    marginals = normalise(forward * backward, 1)[:, BOILERPLATE] * mask
    pair_scores = (
        forward[:-1, :, None]
        * transition_potentials[..., None]
        * (potentials * backward)[1:, None]
    )
    return marginals, np.einsum("labs,ls->ab", normalise(pair_scores, (1, 2)), mask[1:])
