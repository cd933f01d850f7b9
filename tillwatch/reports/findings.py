"""Summary and recovery reports over the stored findings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import (
    assign,
    columns,
    is_in,
    like_any,
    custom_sort_key,
)
from tillwatch.functions.money import percentage, ratio, sum_amounts
from tillwatch.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    sum_micros_between,
    timestamp_literal,
)
from tillwatch.operators.findings import deduplicate_findings
from tillwatch.operators.ordering import exact_median
from tillwatch.vocabulary import (
    CLOSED_STATUSES,
    URGENT_SEVERITIES,
    SEVERITIES,
    STATUSES,
)

# The rank error of an approximate quantile is at most the finding count divided by this value.
QUANTILE_ACCURACY = 2_000

_TOTAL_LEAKAGE = sum_amounts("leakage_amount")
_MEAN_LEAKAGE = "CAST(sum(leakage_amount) AS double) / count(*)"
_RECOVERED_AMOUNT = sum_amounts("leakage_amount", where="status = 'recovered'")
_WRITTEN_OFF_AMOUNT = sum_amounts("leakage_amount", where="status = 'written_off'")
_IS_URGENT = is_in("severity", URGENT_SEVERITIES)
_IS_CLOSED = is_in("status", CLOSED_STATUSES)
_IS_OPEN = f"NOT coalesce({_IS_CLOSED}, false)"


def summarize_by_severity(findings: DataFrame) -> DataFrame:
    """Aggregate finding counts and leakage amounts by severity, most severe first."""
    aggregates = columns(
        finding_count="count(*)",
        total_leakage=_TOTAL_LEAKAGE,
        avg_leakage=_MEAN_LEAKAGE,
        min_leakage="min(leakage_amount)",
        max_leakage="max(leakage_amount)",
    )
    sort_key = F.expr(custom_sort_key("severity", SEVERITIES))
    return findings.groupBy("severity").agg(*aggregates).orderBy(sort_key)


def by_type(findings: DataFrame) -> DataFrame:
    """Aggregate finding counts and amounts by leakage type, largest total first."""
    aggregates = columns(
        occurrences="count(*)", total_amount=_TOTAL_LEAKAGE, avg_amount=_MEAN_LEAKAGE
    )
    totals = findings.groupBy("leakage_type").agg(*aggregates)
    return totals.orderBy(F.desc("total_amount"), "leakage_type")


def summarize_by_type_and_severity(
    findings: DataFrame, test_patterns: Sequence[str]
) -> DataFrame:
    """Count findings by type and severity, with a separate count for those on test sales."""
    is_test = like_any("transaction_id", test_patterns)
    aggregates = columns(
        finding_count="count(*)", test_finding_count=f"count_if({is_test})"
    )
    return findings.groupBy("leakage_type", "severity").agg(*aggregates)


def summarize_by_status(findings: DataFrame, run_at: datetime) -> DataFrame:
    """Aggregate finding counts, total leakage and mean age by status, in lifecycle order."""
    total_age_micros = sum_micros_between("created_at", timestamp_literal(run_at))
    aggregates = columns(
        finding_count="count(*)",
        unassigned_count="count_if(assigned_to IS NULL)",
        total_amount=_TOTAL_LEAKAGE,
        avg_age_hours=ratio(
            total_age_micros,
            f"count(created_at) * {MICROS_PER_HOUR}BD",
            1,
            "decimal(18,1)",
        ),
    )
    sort_key = F.expr(custom_sort_key("status", STATUSES))
    return (
        findings.groupBy("status")
        .agg(*aggregates)
        .orderBy(sort_key, F.asc_nulls_last("status"))
    )


def assignee_workload(findings: DataFrame, run_at: datetime) -> DataFrame:
    """Return each assignee's finding count, total leakage and mean hours since assignment."""
    total_age_micros = f"CAST({sum_micros_between('assigned_at', timestamp_literal(run_at))} AS double)"
    aggregates = columns(
        assigned_findings="count(*)",
        total_leakage_value=_TOTAL_LEAKAGE,
        avg_assignment_age_hours=f"try_divide({total_age_micros}, count(assigned_at)) / {MICROS_PER_HOUR}",
    )
    workloads = (
        findings.filter("assigned_to IS NOT NULL")
        .groupBy("assigned_to")
        .agg(*aggregates)
    )
    return workloads.orderBy(F.desc("total_leakage_value"), "assigned_to")


def get_unassigned_urgent(findings: DataFrame, run_at: datetime) -> DataFrame:
    """Return critical and high findings still in ``detected``, with their age, largest amount first."""
    age_micros = micros_between("created_at", timestamp_literal(run_at))
    urgent_findings = findings.filter(
        f"status = 'detected' AND {_IS_URGENT}"
    ).selectExpr(
        "id AS finding_id",
        "transaction_id",
        "leakage_type",
        "severity",
        "leakage_amount",
        "description",
        "created_at",
        f"{age_micros} / {MICROS_PER_HOUR} AS hours_unassigned",
    )
    return urgent_findings.orderBy(F.desc("leakage_amount"), "finding_id")


def get_active_high_value(findings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return critical and high findings that are not yet in recovery, with their seller."""
    active_findings = findings.filter(
        f"status IN ('detected', 'investigating') AND {_IS_URGENT}"
    )
    sellers = sales.selectExpr("id AS transaction_id", "seller_id", "category")
    report = active_findings.join(sellers, "transaction_id").selectExpr(
        "id AS finding_id",
        "transaction_id",
        "seller_id",
        "category",
        "leakage_type",
        "severity",
        "leakage_amount",
        "status",
        "assigned_to",
        "created_at",
    )
    return report.orderBy(F.desc("leakage_amount"), "finding_id")


def with_daily_totals(
    findings: DataFrame, sales: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Enrich each finding with its seller and the daily totals for the finding's creation date."""
    sellers = sales.selectExpr("id AS transaction_id", "seller_id")
    daily_totals = summaries.select(
        "report_date", "total_transactions", "total_leakage_amount"
    )
    dated_findings = assign(findings, report_date="CAST(created_at AS date)")
    joined = dated_findings.join(sellers, "transaction_id", "left").join(
        daily_totals, "report_date", "left"
    )
    return joined.selectExpr(
        "transaction_id",
        "leakage_type",
        "seller_id",
        "severity",
        "leakage_amount",
        "status",
        "assigned_to",
        "report_date",
        "total_transactions AS day_transactions",
        "total_leakage_amount AS day_leakage_amount",
    )


def compute_seller_balances(findings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute open, recovered and written-off amounts per seller from deduplicated findings."""
    unique_findings = deduplicate_findings(
        findings, "leakage_amount", "status", "created_at"
    )
    sellers = sales.selectExpr("id AS transaction_id", "seller_id")
    aggregates = columns(
        open_findings=f"count_if({_IS_OPEN})",
        open_amount=sum_amounts("leakage_amount", where=_IS_OPEN),
        recovered_amount=_RECOVERED_AMOUNT,
        written_off_amount=_WRITTEN_OFF_AMOUNT,
        oldest_open_at=f"min(created_at) FILTER (WHERE {_IS_OPEN})",
    )
    return (
        unique_findings.join(sellers, "transaction_id")
        .groupBy("seller_id")
        .agg(*aggregates)
    )


def summarize_outcomes_by_month(findings: DataFrame) -> DataFrame:
    """Summarize leakage, recovery rate and median time to close by detection month and type."""
    group_keys = ["detected_month", "leakage_type"]
    month = "trunc(CAST(created_at AS date), 'month')"
    dated_findings = assign(
        findings.filter("created_at IS NOT NULL"), detected_month=month
    )
    recovery_pct = percentage(
        _RECOVERED_AMOUNT, _TOTAL_LEAKAGE, places=1, dtype="decimal(18,1)"
    )
    aggregates = columns(
        finding_count="count(*)",
        found_amount=_TOTAL_LEAKAGE,
        recovered_amount=_RECOVERED_AMOUNT,
        written_off_amount=_WRITTEN_OFF_AMOUNT,
        recovery_percentage=f"IF({_TOTAL_LEAKAGE} > 0, {recovery_pct}, NULL)",
    )
    time_to_close = micros_between("created_at", "resolved_at")
    medians = exact_median(
        dated_findings.filter(_IS_CLOSED), group_keys, time_to_close, "median"
    ).selectExpr(*group_keys, f"median / {MICROS_PER_HOUR} AS median_hours_to_close")
    return (
        dated_findings.groupBy(*group_keys)
        .agg(*aggregates)
        .join(medians, group_keys, "left")
    )


def estimate_loss_quantiles(findings: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive leakage amounts for each leakage type."""
    quantiles = (
        f"percentile_approx(leakage_amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        findings.filter("leakage_amount > 0")
        .groupBy("leakage_type")
        .agg(*columns(finding_count="count(*)", at=quantiles))
        .selectExpr(
            "leakage_type",
            "finding_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
