"""Predict each sale's leakage risk using only features available before settlement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign
from tillwatch.functions.times import timestamp_literal
from tillwatch.models import quality
from tillwatch.models.rate_model import RateModel
from tillwatch.runtime.scratch import materialize

# Commission and payout are excluded because the audit derives the label from them.
FEATURES = {
    "seller": "seller_id",
    "buyer": "buyer_id",
    "code": "discount_code",
    "kind": "discount_code IS NULL, coalesce(is_free_trial, false), gross_amount = 0",
    "price": "floor(2 * log2(gross_amount + 1))",
    "product_price": "category, product_type, floor(log2(gross_amount + 1))",
}


def score_sales(sales: DataFrame, train_before: datetime, model_dir: str) -> DataFrame:
    """Return a ``risk_score`` for every sale outside the training set.

    The model is trained on audited sales created before ``train_before``, unless ``model_dir``
    already holds one. ``label`` is the audit result, if any, and metrics are reported against it.
    """
    labelled = assign(sales, label="IF(processed_at IS NULL, NULL, has_leakage)")
    is_training = (
        f"label IS NOT NULL AND created_at < {timestamp_literal(train_before)}"
    )
    model = RateModel.load(sales.sparkSession, model_dir) or RateModel.train(
        labelled.filter(is_training), FEATURES, model_dir
    )
    scored = model.score(labelled.filter(f"({is_training}) IS NOT TRUE"), "risk_score")
    scores = materialize(scored.select("id", "label", "risk_score"))
    quality.report_metrics(scores, "risk_score", model_dir)
    return scores
