"""Scoring and anomaly detection queries. Pass ``model_dir`` to persist and reuse a model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.leak_risk import score_sales
from tillwatch.models.recovery_likelihood import score_findings
from tillwatch.models.seller_anomalies import detect_seller_shifts
from tillwatch.operators.commission import (
    audit_commission,
    classify_sales,
    match_flat_rate,
)
from tillwatch.operators.constraints import apply_defaults
from tillwatch.operators.rate_history import with_effective_rate
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.runtime.scratch import new_scratch_path
from tillwatch.sources.folders import read_table, read_tables
from tillwatch.tables import (
    ALL_FINDINGS,
    PARTNER_SALES,
    PRICING_RULES,
    RATE_HISTORY,
    SALES,
)


def leak_risk_scores(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 6, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the leakage probability for each sale outside the training set."""
    sales = read_table(spark, data_dir, SALES)
    return score_sales(
        sales, train_before, model_dir or new_scratch_path(spark, "model")
    )


def recovery_likelihood_scores(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 5, 15),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the recovery probability for each finding outside the training set."""
    findings, sales = read_tables(spark, data_dir, ALL_FINDINGS, SALES)
    return score_findings(
        findings, sales, train_before, model_dir or new_scratch_path(spark, "model")
    )


def seller_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    recent_days: int = 28,
) -> DataFrame:
    """Compare each seller's recent prices, take rate and code usage with their own baseline."""
    audited_df = audit_commission(
        *read_tables(spark, data_dir, SALES, PRICING_RULES), run_at
    )
    return detect_seller_shifts(audited_df, run_at, recent_days)


def partner_seller_anomalies(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    recent_days: int = 28,
) -> DataFrame:
    """Detect seller anomalies on a partner storefront. Adopting a new list rate is not flagged."""
    sales = with_effective_rate(
        *read_tables(spark, data_dir, PARTNER_SALES, RATE_HISTORY)
    )
    audited_df = classify_sales(
        match_flat_rate(apply_defaults(sales, SALES), "rate_in_force"), run_at
    )
    return detect_seller_shifts(audited_df, run_at, recent_days)
