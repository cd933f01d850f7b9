"""Document quality filtering based on line-level boilerplate detection.

A conditional random field (CRF) labels each line as content or boilerplate, using neighbouring
lines as context. It needs no manual labels: it is weakly supervised by the unambiguous lines in the
corpus and generalises to the rest. Evaluation requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwatch.llm import arrays
from tillwatch.llm.line_crf import BOILERPLATE, LineModel, fit_crf
from tillwatch.llm.line_measures import FEATURES, SYMBOLS, Lines, assign_weak_labels
from tillwatch.llm.tasks import apply_text_udf
from tillwatch.llm.training import SampleLimits, sample_examples

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the filter.

    Attributes:
        max_repeat_percent: the maximum percentage of words in 5-grams repeated within the document.
        min_content_share: the minimum fraction of word characters in lines labelled as content.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, sample_limits: SampleLimits = SampleLimits(2_000, 600_000)
) -> LineModel:
    """Fit the CRF on a bounded sample. With no documents, it labels every line as content."""
    training_lines = apply_text_udf(
        docs.sparkSession, _extract_training_lines, "array<double>"
    )
    examples = sample_examples(
        docs, docs.selectExpr("doc_id", "0 AS label"), training_lines, sample_limits
    )
    return fit_crf(
        [row.reshape(-1, len(FEATURES) + 1) for row in examples.rows], len(FEATURES)
    )


def evaluate_documents(
    docs: DataFrame,
    model: LineModel,
    retention: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each ``doc_id`` with quality metrics for its full text and the filter result.

    ``base_failed`` flags too few words or too many repeated words. ``kept`` additionally requires
    ``content_share`` to be at or above its threshold. ``boilerplate_lines`` is zero-indexed.

    Null or empty text has no words and fails. Rows are evaluated independently, even with null or
    duplicate IDs. Empty input returns no rows.
    """
    evaluated_df = docs.select(
        "doc_id", _verdict_column(docs, model, retention).alias("verdict")
    )
    return evaluated_df.select("doc_id", "verdict.*")


def drop_rejected(
    docs: DataFrame,
    model: LineModel,
    retention: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(_verdict_column(docs, model, retention)["kept"])


def _verdict_column(
    docs: DataFrame, model: LineModel, retention: QualityThresholds
) -> Column:
    return apply_text_udf(
        docs.sparkSession, partial(_evaluate_texts, model, retention), _VERDICT_SCHEMA
    )


def _extract_training_lines(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    features = lines.features()
    rows = np.column_stack([features, assign_weak_labels(lines, features)])
    return arrays.to_list_array(
        rows.ravel(), lines.per_text(np.full(len(rows), rows.shape[1]))
    )


def _evaluate_texts(
    model: LineModel, retention: QualityThresholds, texts: pa.Array
) -> pa.Array:
    lines = Lines(texts)
    emissions = (lines.features() @ model.weights).tolist()
    doc_bounds = pairwise([*arrays.run_starts(lines.owners), len(emissions)])
    labels = chain.from_iterable(
        model.viterbi(emissions[start:end]) for start, end in doc_bounds
    )
    is_boilerplate = np.fromiter(labels, np.int64) == BOILERPLATE

    n_words = lines.per_text(lines.n_words)
    word_chars = lines.per_text(lines.word_chars)
    n_repeat_words = lines.per_text(lines.repeat_words())
    is_repetitive = 100 * n_repeat_words > retention.max_repeat_percent * n_words
    base_failed = (n_words < retention.min_words) | is_repetitive
    content_share = lines.per_text(
        lines.word_chars * ~is_boilerplate
    ) / word_chars.clip(1)
    result = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.count_bytes(SYMBOLS)),
        "n_dup_lines": lines.per_text(lines.duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= retention.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": arrays.to_list_array(
            lines.numbers[is_boilerplate], lines.per_text(is_boilerplate)
        ),
    }
    return pa.record_batch(result).to_struct_array()
