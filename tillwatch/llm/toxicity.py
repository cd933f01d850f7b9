"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to its logit. This captures interactions that a linear model cannot, such
as an insult and a group name that are non-toxic separately but toxic together.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm import arrays, training
from tillwatch.llm.descent import Adam
from tillwatch.llm.tasks import apply_text_udf
from tillwatch.llm.training import Examples, SampleLimits

_STEM_CHARS = 5
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_NON_ASCII_PUNCTUATION = "¡¿«»‘’‚“”„–—…"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters for the toxicity model.

    Attributes:
        evidence: the minimum G statistic for a term's association with toxicity to be significant.
        sparsity, shrinkage: the L1 penalty on weights and the L2 penalty on latent vectors.
    """

    sample: SampleLimits = SampleLimits(documents=20_000)
    factors: int = 4
    min_documents: int = 3
    evidence: float = 15.0
    steps: int = 400
    batch_size: int = 96
    learning_rate: float = 0.1
    sparsity: float = 2e-5
    shrinkage: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine whose size is bounded by the size of its training sample.

    Terms significantly associated with toxicity (``telling``) have a feature value of 1. A text's
    other terms are scaled to unit L2 norm, so a long non-toxic text does not accumulate a high
    score.
    """

    terms: np.ndarray
    telling: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        term_indices, text_indices = training.look_up_features(
            hashed_terms(texts), self.terms
        )
        return pa.array(
            arrays.sigmoid(self.forward(term_indices, text_indices, len(texts))[0])
        )

    def forward(
        self, term_indices: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, ...]:
        """Return text logits, term feature values and each term's sum of co-occurring term vectors.

        Multiplying each term's vector by that sum covers all pairwise interactions in linear time.
        """
        is_significant = self.telling[term_indices]
        values = np.where(
            is_significant,
            1,
            (np.bincount(text_indices, ~is_significant, n_texts).clip(1) ** -0.5)[
                text_indices
            ],
        )
        term_vectors = self.vectors.take(term_indices, axis=1) * values
        context_sums = np.array(
            [
                np.bincount(text_indices, factor, n_texts)[text_indices]
                for factor in term_vectors
            ]
        )
        context_sums = context_sums.reshape(term_vectors.shape) - term_vectors
        contributions = self.weights[term_indices] * values + 0.5 * np.einsum(
            "ft,ft->t", term_vectors, context_sums
        )
        return (
            self.bias + np.bincount(text_indices, contributions, n_texts),
            values,
            context_sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> FactorizationMachine:
    """Fit a toxicity model on a bounded sample of the documents with a ``label`` in ``labels``.

    Null ids and labels are ignored. With no labelled text, every score is just below 0.5.
    """
    features = apply_text_udf(docs.sparkSession, hashed_terms, "array<int>")
    return fit_factorization_machine(
        training.sample_examples(docs, labels, features, settings.sample), settings
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1 for its full text, and ``predicted``.

    Null or empty text is scored from the bias alone. Rows are scored independently, even if
    ``doc_id`` is null or duplicated, so identical texts get the same score. Empty input returns no
    rows. No shuffle is required.
    """
    return training.with_prediction(
        docs, apply_text_udf(docs.sparkSession, model.score, "double")
    )


def hashed_terms(texts: pa.Array) -> pa.Array:
    """Hash each text's distinct lowercase words and their prefixes, which act as crude stems."""
    offsets, data = arrays.utf8_buffers(texts)
    words = arrays.split_words(
        arrays.array_from_buffers(_PUNCTUATION_TO_SPACE[data], offsets, pa.string())
    )
    terms = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _NON_ASCII_PUNCTUATION)
    stems = pc.utf8_slice_codeunits(terms, 0, _STEM_CHARS).dictionary_encode()
    stem_hashes = arrays.hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    vocabulary_hashes = arrays.hash_strings(terms), stem_hashes
    features = [(hashes[words.codes], words.owners) for hashes in vocabulary_hashes]
    return arrays.hashed_sets(features, len(texts), training.FEATURE_BITS)


def fit_factorization_machine(
    examples: Examples, settings: ToxicityTrainingConfig
) -> FactorizationMachine:
    """Fit a factorization machine by minimising logistic loss with mini-batch Adam."""
    terms, (rows, labels), counts = training.count_features(
        examples, settings.min_documents
    )
    class_sizes = np.bincount(labels, minlength=2)
    rng = np.random.default_rng(settings.seed)
    model = FactorizationMachine(
        terms,
        telling=_signed_g_statistic(counts, class_sizes) >= settings.evidence,
        bias=np.log([(class_sizes[1] + 1) / (class_sizes[0] + 1.1)]),
        weights=np.zeros(len(terms)),
        vectors=rng.normal(0, 0.01, (settings.factors, len(terms))),
    )
    optimiser = Adam([model.bias, model.weights, model.vectors], settings.learning_rate)
    for step in range(settings.steps if rows else 0):
        batch = rng.integers(len(rows), size=settings.batch_size)
        term_indices = np.concatenate([rows[row] for row in batch], dtype=np.int64)
        text_indices = np.repeat(
            np.arange(len(batch)), [len(rows[row]) for row in batch]
        )
        logits, values, context_sums = model.forward(
            term_indices, text_indices, len(batch)
        )
        errors = (arrays.sigmoid(logits) - labels[batch]) / len(batch)
        term_grads = errors[text_indices] * values
        weight_grads = np.bincount(term_indices, term_grads, len(terms))
        vector_grads = settings.shrinkage * model.vectors
        for gradient, factor in zip(vector_grads, context_sums, strict=True):
            gradient += np.bincount(term_indices, term_grads * factor, len(terms))
        weight_grads = weight_grads + settings.sparsity * np.sign(model.weights)
        optimiser.step(
            [errors.sum(), weight_grads, vector_grads], pace=1 - step / settings.steps
        )
    return model


def _signed_g_statistic(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each term's G statistic against the label, negated if it indicates non-toxic text."""
    observed = np.array([counts, class_sizes[:, None] - counts])
    expected = (
        observed.sum(axis=1, keepdims=True)
        * (class_sizes / max(class_sizes.sum(), 1))[:, None]
    )
    statistic = 2 * (observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))).sum(
        axis=(0, 1)
    )
    return statistic * np.sign(counts[1] - expected[0, 1])
