"""Evaluation metrics for predicted probabilities on held-out data."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import columns
from tillwatch.functions.times import utc_now
from tillwatch.operators.ordering import running_sum
from tillwatch.runtime import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelMetrics:
    """Evaluation metrics. ROC AUC needs both classes; the Brier score needs at least one row."""

    labelled_rows: int
    area_under_roc: float | None
    brier_score: float | None


def measure(scored: DataFrame, score_col: str) -> ModelMetrics:
    """Compute metrics for a probability column over the rows with a non-null ``label``."""
    agg_exprs = columns(
        hits="count_if(label)",
        misses="count_if(NOT label)",
        error=f"sum(pow({score_col} - CAST(label AS int), 2))",
    )
    score_stats = scored.filter("label IS NOT NULL").groupBy(score_col).agg(*agg_exprs)
    ranked = running_sum(score_stats, [], [score_col], "misses", "misses_so_far")
    concordant_pairs = "sum(hits * (misses_so_far - misses / 2))"
    totals = ranked.selectExpr(
        "coalesce(sum(hits + misses), 0)",
        f"try_divide({concordant_pairs}, 1D * sum(hits) * sum(misses))",
        "try_divide(sum(error), sum(hits + misses))",
    )
    return ModelMetrics(*totals.first())


def report_metrics(scored: DataFrame, score_col: str, model_dir: str) -> ModelMetrics:
    """Compute and log the metrics, and append them to the history under ``model_dir``."""
    metrics = measure(scored, score_col)
    log.info("quality of %s on held-out rows: %s", score_col, metrics)
    path = f"{model_dir}/quality/{utc_now():%Y%m%dT%H%M%S%f}.json"
    files.create_text_file_atomically(
        scored.sparkSession, path, json.dumps(asdict(metrics))
    )
    return metrics
