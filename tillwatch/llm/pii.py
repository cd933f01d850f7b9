"""PII detection and redaction, with no Python UDFs or shuffles.

Emails, IP addresses, card numbers and international phone numbers are detected by format. For other
kinds, broad patterns generate candidate spans that may overlap. Boosted trees score each candidate
on its format and preceding words, and a per-kind threshold is applied to the calibrated
probability. The trees are compiled to a single SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import boosting
from tillwatch.llm import pii_candidates as candidates
from tillwatch.llm.arrays import sigmoid
from tillwatch.llm.frames import let
from tillwatch.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    excerpt,
    with_document_context,
    candidate_spans,
    prefix_scan,
)
from tillwatch.llm.workspace import workspace

_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanTrainingConfig:
    """Training settings for the span classifier.

    Attributes:
        max_candidates: the maximum number of candidate spans to sample. A third are held out for
            calibration.
        miss_cost: the cost of a false negative relative to a false positive.
    """

    max_candidates: int = 50_000
    n_trees: int = 60
    depth: int = 5
    learning_rate: float = 0.3
    miss_cost: float = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and per-kind probability thresholds."""

    trees: list[boosting.Tree]
    slope: float
    offset: float
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame, settings: SpanTrainingConfig = SpanTrainingConfig()
) -> SpanModel:
    """Fit the classifier on rows of ``text`` and ``marked`` PII spans (``start`` and ``end``).

    A candidate is labelled positive if it covers a marked span. With no examples, the model
    accepts every candidate.
    """
    label_sql = "exists(marked, mark -> mark.start >= span.start AND mark.end <= span.end) IS TRUE"
    example_sql = f"struct(span.kind AS kind, {label_sql} AS label, {candidates.features()} AS values)"
    labelled_spans = with_document_context(
        f"transform({candidate_spans(AMBIGUOUS_GENERATORS)}, span -> {example_sql})"
    )
    with workspace(examples.sparkSession) as work:
        spans_df = work.save(examples).selectExpr(
            "xxhash64(text) AS draw", f"inline({labelled_spans})"
        )
        rows = (
            spans_df.orderBy("draw", "kind", "values")
            .limit(settings.max_candidates)
            .collect()
        )
    features = np.array([row.values for row in rows], int).reshape(
        -1, len(candidates.FEATURES)
    )
    labels = np.array([row.label for row in rows], bool)
    kinds = np.array([row.kind for row in rows], str)
    holdout = np.array([row.draw % _CALIBRATION_FOLDS == 0 for row in rows], bool)

    trees = boosting.fit_trees(
        features[~holdout],
        labels[~holdout],
        settings.n_trees,
        settings.depth,
        settings.learning_rate,
    )
    margins = sum(boosting.predict_tree(tree, features) for tree in trees)
    slope, offset = boosting.platt_scaling(margins[holdout], labels[holdout])
    probabilities = sigmoid(slope * margins + offset)
    thresholds = {}
    for generator in AMBIGUOUS_GENERATORS:
        mask = holdout & (kinds == generator.kind)
        thresholds[generator.kind] = _select_min_cost_threshold(
            probabilities[mask], labels[mask], settings.miss_cost
        )
    return SpanModel(trees, slope, offset, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` and ``redacted`` text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``. High-confidence spans are always kept. Other spans are dropped if contained in
    an earlier span, ordered by start, then by descending length and probability. In the redacted
    text, each group of overlapping spans is replaced by one placeholder, such as ``[EMAIL]``.

    Null or empty text has no spans and is returned unchanged. Long texts are not truncated. Rows
    are processed independently, even with null or duplicate IDs. Empty input returns no rows.
    """
    result_sql = let(
        "spans",
        _spans_sql(model),
        f"struct(spans AS spans, {_redacted_text_sql()} AS rest)",
    )
    detected_df = docs.selectExpr(
        "doc_id",
        "text IS NULL AS is_null",
        f"{with_document_context(result_sql)} AS found",
    )
    return detected_df.selectExpr(
        "doc_id", "found.spans", "IF(is_null, NULL, found.rest) AS redacted"
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact ``text`` as in ``detect_pii``, preserving all rows and other columns."""
    redacted_sql = with_document_context(
        let("spans", _spans_sql(model), _redacted_text_sql())
    )
    return docs.withColumn("text", F.expr(f"IF(text IS NULL, NULL, {redacted_sql})"))


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest holdout cost, nearest the theoretical optimum on ties."""
    thresholds = np.arange(5, 96) / 100
    predicted = probabilities >= thresholds[:, None]
    costs = miss_cost * (~predicted & labels).sum(axis=1) + (predicted & ~labels).sum(
        axis=1
    )
    return float(
        thresholds[np.lexsort([abs(thresholds - 1 / (1 + miss_cost)), costs])[0]]
    )


def _spans_sql(model: SpanModel) -> str:
    def build_sort_key(is_ambiguous: bool, probability: str) -> str:
        return (
            f"span -> named_struct('start', span.start, 'shortness', -span.end, 'doubtful',"
            f" {is_ambiguous}, 'unlikeliness', -({probability}), 'kind', span.kind)"
        )

    trees = ", ".join(boosting.tree_to_sql(tree, "x") for tree in model.trees)
    margin = let(
        "x", candidates.features(), f"aggregate(array({trees}), 0D, (s, t) -> s + t)"
    )
    probability = f"1 / (1 + exp(-({model.slope}D * {margin} + {model.offset}D)))"
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {p}D" for kind, p in model.thresholds.items()
    )
    scored = f"transform({candidate_spans(AMBIGUOUS_GENERATORS)}, {build_sort_key(True, probability)})"
    selected = f"filter({scored}, span -> -span.unlikeliness >= CASE span.kind {threshold_cases} END)"
    high_confidence = f"transform({candidate_spans(HIGH_CONFIDENCE_GENERATORS)}, {build_sort_key(False, '1D')})"

    running_max_end = prefix_scan(
        "transform(ordered, span -> -span.shortness)", "greatest(earlier, later)"
    )
    keep_predicate = (
        "(span, n) -> IF(span.doubtful AND n > 0, -span.shortness > reach[n - 1], true)"
    )
    projection = (
        "span -> named_struct('kind', span.kind, 'start', span.start, 'end', -span.shortness,"
        " 'probability', -span.unlikeliness)"
    )
    filtered = let(
        "reach",
        running_max_end,
        f"transform(filter(ordered, {keep_predicate}), {projection})",
    )
    return let(
        "ordered", f"sort_array(concat({high_confidence}, {selected}))", filtered
    )


def _redacted_text_sql() -> str:
    """Build SQL that replaces the text's sorted ``spans`` with placeholders."""
    running_max_end = prefix_scan(
        "transform(spans, span -> span.end)", "greatest(earlier, later)"
    )
    part = f"{excerpt('done[n]', 'span.start')} || '[' || upper(span.kind) || ']'"
    parts = f"array_join(transform(spans, (span, n) -> IF(span.start < done[n], '', {part})), '')"
    tail = excerpt("done[size(spans)]", "int(length(wide) / 4)")
    return f"IF(size(spans) = 0, text, {let('done', f'array(0) || {running_max_end}', f'{parts} || {tail}')})"
