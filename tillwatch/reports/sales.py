"""Volume, leakage and revenue reports based on sales and their audit flags."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import assign, columns
from tillwatch.functions.money import (
    TOTAL_TYPE,
    as_total,
    percentage,
    ratio,
    sum_amounts,
)
from tillwatch.functions.times import (
    MICROS_PER_SECOND,
    DateRange,
    start_of_hour,
    sum_micros_between,
    timestamp_literal,
)
from tillwatch.operators.commission import IS_UNPAID_TRIAL
from tillwatch.operators.ordering import running_min, rank_top_n
from tillwatch.operators.skew import repartition_for_skew_join

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14

_COUNT_AGGREGATES = {
    "total_transactions": "count(*)",
    "transactions_with_leakage": "count_if(has_leakage)",
}


def count_by_day(sales: DataFrame) -> DataFrame:
    """Count sales per date, newest first. Null dates sort last."""
    sales_by_day = sales.groupBy(*columns(sale_date="CAST(created_at AS date)"))
    return sales_by_day.agg(*columns(total_transactions="count(*)")).orderBy(
        F.desc("sale_date")
    )


def hourly_throughput(sales: DataFrame, run_at: datetime) -> DataFrame:
    """Count today's audited sales per hour, with the mean processing latency in seconds."""
    total_latency_micros = sum_micros_between("created_at", "processed_at")
    aggregates = columns(
        transactions_processed="count(*)",
        with_leakage="count_if(has_leakage)",
        avg_processing_seconds=ratio(
            total_latency_micros, f"count(*) * {MICROS_PER_SECOND}BD", 2, TOTAL_TYPE
        ),
    )
    return (
        sales.filter(
            f"processed_at IS NOT NULL AND {DateRange.since(run_at).contain('created_at')}"
        )
        .groupBy(*columns(hour_start=start_of_hour("created_at")))
        .agg(*aggregates)
        .orderBy(F.desc("hour_start"))
    )


def recent(sales: DataFrame, run_at: datetime, limit: int = 20) -> DataFrame:
    """Return the latest sales from the last 24 hours."""
    recent_sales = sales.filter(
        f"created_at >= {timestamp_literal(run_at - timedelta(hours=24))}"
    )
    return rank_top_n(
        recent_sales, [F.desc("created_at"), "id"], limit, "recency_rank"
    ).selectExpr(
        "recency_rank",
        "id",
        "seller_id",
        "category",
        "gross_amount",
        "commission_amount",
        "has_leakage",
        "created_at",
    )


def get_sales_with_leakage(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Return sales flagged for leakage with their finding counts, largest leakage first."""
    flagged_sales = sales.filter("has_leakage").join(
        _aggregate_findings_by_sale(findings), "id", "left"
    )
    report = flagged_sales.selectExpr(
        "id",
        "category",
        "gross_amount",
        "commission_amount",
        "commission_rate",
        "leakage_amount",
        "coalesce(findings, 0) AS finding_count",
    )
    return report.orderBy(F.desc("leakage_amount"), "id")


def summarize_by_category(sales: DataFrame) -> DataFrame:
    """Compute the leakage rate and total leakage per category, highest rate first."""
    aggregates = columns(
        **_COUNT_AGGREGATES,
        leakage_percentage=percentage("count_if(has_leakage)", "count(*)", places=2),
        total_leakage_amount=as_total("sum(leakage_amount)"),
    )
    return (
        sales.groupBy("category")
        .agg(*aggregates)
        .orderBy(F.desc("leakage_percentage"), "category")
    )


def top_leaking_sellers(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top sellers by total leakage, with the percentage of their sales affected."""
    aggregates = columns(
        **_COUNT_AGGREGATES,
        leakage_rate=percentage("count_if(has_leakage)", "count(*)", 1, "decimal(4,1)"),
        total_leakage=as_total("sum(leakage_amount)"),
    )
    seller_totals = (
        sales.groupBy("seller_id")
        .agg(*aggregates)
        .filter("transactions_with_leakage > 0")
    )
    ranked = rank_top_n(
        seller_totals, [F.desc("total_leakage"), "seller_id"], limit, "seller_rank"
    )
    return ranked.selectExpr("seller_rank", *seller_totals.columns)


def financial_impact(
    sales: DataFrame, findings: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return one row of overall totals, excluding orphaned findings.

    ``legacy`` counts a sale's amounts once per finding, to match older reports.
    """
    multiplier = " * coalesce(findings, 1)" if legacy else ""
    gross = sum_amounts(f"gross_amount{multiplier}")
    leakage = sum_amounts(f"leakage_amount{multiplier}")
    aggregates = columns(
        total_transactions="count(*)",
        transactions_with_issues="count_if(has_leakage)",
        total_gross_revenue=gross,
        total_commission_collected=sum_amounts(f"commission_amount{multiplier}"),
        total_leakage_identified=leakage,
        leakage_as_percent_of_revenue=percentage(
            leakage, gross, places=2, dtype=TOTAL_TYPE
        ),
        total_findings_created="coalesce(sum(findings), 0)",
        findings_recovered="coalesce(sum(recovered), 0)",
        amount_recovered=sum_amounts("recovered_amount"),
    )
    return sales.join(_aggregate_findings_by_sale(findings), "id", "left").agg(
        *aggregates
    )


def estimate_affected_parties(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct affected sellers and buyers over a trailing window for each day with leakage.

    Each day is pre-aggregated into two HyperLogLog sketches, so only the sketches are replicated
    across windows. IDs are hashed because a sketch would skip empty strings.
    """
    sketch_aggregates = columns(
        leaking="count(*)",
        sellers=f"hll_sketch_agg(xxhash64(seller_id), {SKETCH_BITS})",
        buyers=f"hll_sketch_agg(xxhash64(buyer_id), {SKETCH_BITS})",
    )
    daily_sketches = (
        sales.filter("has_leakage AND created_at IS NOT NULL")
        .groupBy(*columns(day="CAST(created_at AS date)"))
        .agg(*sketch_aggregates)
    )
    window_end_dates = f"explode(sequence(day, date_add(day, {window_days - 1})))"
    aggregates = columns(
        leaking_transactions="sum(leaking)",
        affected_sellers="hll_sketch_estimate(hll_union_agg(sellers))",
        affected_buyers="hll_sketch_estimate(hll_union_agg(buyers))",
        last_day="max(day)",
    )
    windows = (
        assign(daily_sketches, report_date=window_end_dates)
        .groupBy("report_date")
        .agg(*aggregates)
    )
    return windows.filter("last_day = report_date").drop("last_day")


def find_trial_conversions(sales: DataFrame, run_at: datetime) -> DataFrame:
    """Return each unpaid free trial with its age and the buyer's next payment to the same seller.

    To avoid a many-to-many join, trials and payments are unioned and sorted newest first. The
    running minimum of the payments at a trial's row is then the first payment after that trial.
    """
    key_cols = ["buyer_id", "seller_id"]
    events = sales.selectExpr(
        *key_cols, "id", "created_at", "is_free_trial", "gross_amount"
    )
    trials = events.filter(IS_UNPAID_TRIAL)
    payments = events.filter("gross_amount > 0 AND created_at IS NOT NULL").join(
        repartition_for_skew_join(trials.select(*key_cols).distinct()),
        key_cols,
        "left_semi",
    )
    # Trials sort first on timestamp ties, so a simultaneous payment is not counted as a conversion.
    newest_first = [F.desc_nulls_first("created_at"), "gross_amount", "id"]
    payment_expr = "IF(gross_amount > 0, struct(created_at, id), NULL)"
    with_next_payment = running_min(
        trials.unionByName(payments), key_cols, newest_first, payment_expr, "payment"
    )
    return with_next_payment.filter("gross_amount = 0").selectExpr(
        "id AS transaction_id",
        "seller_id",
        "buyer_id",
        f"datediff({timestamp_literal(run_at)}, created_at) AS days_since",
        "payment IS NOT NULL AS converted",
        "payment.id AS paid_transaction_id",
        "payment.created_at AS paid_at",
    )


def _aggregate_findings_by_sale(findings: DataFrame) -> DataFrame:
    aggregates = columns(
        findings="count(*)",
        recovered="count_if(status = 'recovered')",
        recovered_amount=sum_amounts("leakage_amount", where="status = 'recovered'"),
    )
    return findings.groupBy(*columns(id="transaction_id")).agg(*aggregates)
