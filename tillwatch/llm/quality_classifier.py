"""Quality scoring with an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of word and word-shape n-grams. Each feature is scaled by its
log-count ratio between high- and low-quality texts, and a linear model with hinge loss is fitted
by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm import arrays, training
from tillwatch.llm.tasks import apply_text_udf
from tillwatch.llm.training import Examples, SampleLimits

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)

# Chosen so that a text exactly on the positive-class margin scores 0.95.
_SCORE_SLOPE = np.log(0.95 / 0.05)

# Word-shape class of each byte: punctuation is preserved, and the rest map to digit or letter.
_BYTE_SHAPES = np.array(
    [
        (
            ord("0" if char.isdigit() else "a" if char.isalpha() else char)
            if char.isascii()
            else 97
        )
        for char in map(chr, range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality classifier.

    Attributes:
        smoothing: additive smoothing applied to the counts in the log-count ratios.
        cost: the penalty for margin violations (the SVM's C parameter).
        tolerance: training stops after a pass in which no projected gradient exceeds this value.
    """

    sample: SampleLimits = SampleLimits(documents=10_000)
    min_documents: int = 3
    smoothing: float = 1.0
    cost: float = 10.0
    tolerance: float = 0.05
    max_passes: int = 40
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An NBSVM model over L2-normalised features. Its size is bounded by the training sample."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        feature_indices, text_indices = training.look_up_features(
            hashed_ngrams(texts), self.ngrams
        )
        values = self.ratios[feature_indices]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts))).clip(
            1e-9
        )
        margins = (
            np.bincount(
                text_indices, values * self.weights[feature_indices], len(texts)
            )
            / norms
        )
        return pa.array(arrays.sigmoid(_SCORE_SLOPE * (margins + self.bias)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a model on a bounded sample of the documents that have a ``label`` in ``labels``.

    Null IDs and labels are ignored. With no labelled text, every score is 0.5.
    """
    features = apply_text_udf(docs.sparkSession, hashed_ngrams, "array<int>")
    return fit_model(
        training.sample_examples(docs, labels, features, settings.sample), settings
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` with a 0-1 ``score`` for its full text and the ``predicted`` label.

    Null or empty text is scored on the bias alone. Rows are scored independently, even with null
    or duplicate IDs, so identical texts get the same score. Empty input returns no rows. No shuffle
    is required.
    """
    return training.with_prediction(
        docs, apply_text_udf(docs.sparkSession, model.score, "double")
    )


def hashed_ngrams(texts: pa.Array) -> pa.Array:
    """Return the distinct hashed word and word-shape n-grams of each text.

    A word's shape encodes its case, the classes of its first and last characters, and whether it
    repeats the previous word. Shapes generalise to unseen words and languages.
    """
    words = arrays.split_words(texts)
    offsets, data = arrays.utf8_buffers(words.vocabulary)
    shapes = _BYTE_SHAPES[data[offsets[:-1]]] << 8 | _BYTE_SHAPES[data[offsets[1:] - 1]]
    for has_case in (pc.utf8_is_upper, pc.utf8_is_lower):
        shapes = shapes << 1 | has_case(words.vocabulary).to_numpy(zero_copy_only=False)
    is_repeat = np.ones(len(words.codes), bool)
    is_repeat[arrays.run_starts(words.owners, words.codes)] = False
    streams = [
        (arrays.hash_strings(words.vocabulary)[words.codes], WORD_NGRAMS),
        (shapes[words.codes] << 1 | is_repeat, SHAPE_NGRAMS),
    ]
    ngrams = [
        arrays.ngram_hashes(tokens, words.owners, n)
        for tokens, sizes in streams
        for n in sizes
    ]
    return arrays.hashed_sets(ngrams, len(texts), training.FEATURE_BITS)


def fit_model(examples: Examples, settings: QualityTrainingConfig) -> QualityModel:
    """Compute n-gram log-count ratios and fit the SVM on the scaled indicator features."""
    ngrams, examples, counts = training.count_features(examples, settings.min_documents)
    smoothed = counts + settings.smoothing
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.log(positive_probs / negative_probs)
    weights, bias = dual_coordinate_descent(examples, ratios, settings)
    return QualityModel(
        ngrams, ratios.astype(np.float32), weights.astype(np.float32), bias
    )


def dual_coordinate_descent(
    examples: Examples, ratios: np.ndarray, settings: QualityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit a linear model with hinge loss and return its weights and bias.

    The bias is the weight of a constant feature. Each step solves exactly for one example's dual
    variable, clipped to ``[0, cost]``.
    """
    signs = 2.0 * examples.labels - 1
    norms = [np.linalg.norm(ratios[row]) for row in examples.rows]
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(signs)):
            row, sign, old_alpha = examples.rows[i], signs[i], alphas[i]
            values = ratios[row] / (norms[i] or 1)
            gradient = sign * (weights[row] @ values + bias) - 1
            curvature = 2 if norms[i] else 1
            new_alpha = min(max(old_alpha - gradient / curvature, 0), settings.cost)
            if new_alpha != old_alpha:
                max_gradient, alphas[i] = max(max_gradient, abs(gradient)), new_alpha
                weights[row] += (new_alpha - old_alpha) * sign * values
                bias += (new_alpha - old_alpha) * sign
        if max_gradient <= settings.tolerance:
            break
    return weights, float(bias)
