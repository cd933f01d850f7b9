"""Predict the likelihood of recovering a loss, using closed findings as training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign
from tillwatch.functions.times import timestamp_literal
from tillwatch.models import quality
from tillwatch.models.rate_model import RateModel
from tillwatch.runtime.scratch import materialize

FEATURES = {
    "seller": "seller_id",
    "category": "category",
    "type": "leakage_type",
    "severity": "severity",
    "size": "ceil(log(4, greatest(leakage_amount, 0) + 1))",
}


def score_findings(
    findings: DataFrame, sales: DataFrame, train_before: datetime, model_dir: str
) -> DataFrame:
    """Return the recovery probability and expected recovery of findings outside the training set.

    The model is trained on closed findings created before ``train_before``, unless ``model_dir``
    already holds one. ``label`` is the outcome of later closed findings, and metrics are reported
    against it. A finding with no matching sale is scored on its own columns.
    """
    sale_attributes = sales.selectExpr("id AS transaction_id", "seller_id", "category")
    labelled = materialize(
        findings.join(sale_attributes, "transaction_id", "left").selectExpr(
            "id",
            "seller_id",
            "category",
            "leakage_type",
            "severity",
            "leakage_amount",
            "created_at",
            "CASE status WHEN 'recovered' THEN true WHEN 'written_off' THEN false END AS label",
        )
    )
    is_training = (
        f"label IS NOT NULL AND created_at < {timestamp_literal(train_before)}"
    )
    model = RateModel.load(labelled.sparkSession, model_dir) or RateModel.train(
        labelled.filter(is_training), FEATURES, model_dir
    )
    scored = model.score(
        labelled.filter(f"({is_training}) IS NOT TRUE"), "recovery_probability"
    )
    scores = materialize(
        scored.selectExpr(
            "id AS finding_id", "label", "leakage_amount", "recovery_probability"
        )
    )
    quality.report_metrics(scores, "recovery_probability", model_dir)
    return assign(scores, expected_recovery="recovery_probability * leakage_amount")
