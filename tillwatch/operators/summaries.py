"""Daily metrics for sales and findings, grouped by the date of each row's own ``created_at``.

Rows with a null ``created_at`` are excluded. Every aggregation groups by day, so the same code
serves both daily reports and historical backfills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import assign, columns
from tillwatch.functions.money import percentage, sum_amounts
from tillwatch.functions.times import DateRange
from tillwatch.tables import LEAKAGE_BY_TYPE_DTYPE, TOP_SELLERS_DTYPE
from tillwatch.vocabulary import SEVERITIES

TOP_SELLER_COUNT = 5

_SEVERITY_COUNTS = {
    f"{severity}_findings": f"count_if(severity = '{severity}')"
    for severity in SEVERITIES
}


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate daily sale counts and leakage count, percentage and amount. Supports streaming."""
    totals = (
        _with_report_date(sales)
        .groupBy("report_date")
        .agg(
            *columns(
                total_transactions="count(*)",
                transactions_with_leakage="count_if(has_leakage)",
                total_leakage_amount=sum_amounts("leakage_amount"),
            )
        )
    )
    leakage_pct_expr = percentage(
        "transactions_with_leakage", "total_transactions", places=1
    )
    return assign(totals, leakage_percentage=leakage_pct_expr)


def add_previous_totals(totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Add each day's previous totals to the ``aggregate_daily_sales`` output for new sales."""
    metric_cols = (
        "total_transactions",
        "transactions_with_leakage",
        "total_leakage_amount",
    )
    previous = previous_totals.selectExpr(
        "report_date", *(f"{name} AS earlier_{name}" for name in metric_cols)
    )
    sum_exprs = {name: f"{name} + coalesce(earlier_{name}, 0)" for name in metric_cols}
    updated_totals = assign(totals.join(previous, "report_date", "left"), **sum_exprs)
    leakage_pct_expr = percentage(
        "transactions_with_leakage", "total_transactions", places=1
    )
    return assign(updated_totals, leakage_percentage=leakage_pct_expr).select(
        *totals.columns
    )


def leakage_by_type(findings: DataFrame) -> DataFrame:
    """Aggregate finding counts, amounts and severity counts by day and leakage type."""
    type_expr = "coalesce(nullif(leakage_type, ''), 'unknown')"
    metrics = columns(
        finding_count="count(*)",
        leakage_amount=sum_amounts("leakage_amount"),
        **_SEVERITY_COUNTS,
    )
    return (
        _with_report_date(findings)
        .groupBy("report_date", *columns(leakage_type=type_expr))
        .agg(*metrics)
    )


def aggregate_daily_findings(findings: DataFrame) -> DataFrame:
    """Aggregate daily finding counts, severity counts and a map of metrics by leakage type.

    Findings are pre-aggregated by type, so each day collects one entry per type, not per finding.
    """
    entry_expr = (
        "struct(leakage_type, struct(finding_count AS count, leakage_amount AS amount))"
    )
    metrics = columns(
        total_findings="sum(finding_count)",
        **{name: f"sum({name})" for name in _SEVERITY_COUNTS},
        leakage_by_type=f"map_from_entries(sort_array(collect_list({entry_expr})))",
    )
    return leakage_by_type(findings).groupBy("report_date").agg(*metrics)


def top_sellers(sales: DataFrame, limit: int = TOP_SELLER_COUNT) -> DataFrame:
    """Return each day's top sellers by leakage amount, breaking ties by seller ID.

    Spark applies the limit before the shuffle, so no single task has to rank all of a day's sellers.
    """
    rank_expr = "row_number() OVER (PARTITION BY report_date ORDER BY leakage_amount DESC, seller_id)"
    ranked = assign(_aggregate_daily_losses(sales, "seller_id"), seller_rank=rank_expr)
    return ranked.filter(f"seller_rank <= {limit}").select(
        "report_date",
        "seller_rank",
        "seller_id",
        "leaking_transactions",
        "leakage_amount",
    )


def top_category_and_seller(sales: DataFrame) -> DataFrame:
    """Return the top category, seller and seller list by amount lost for each day with leakage."""
    unpivoted = sales.selectExpr(
        "*", "stack(2, true, seller_id, false, category) AS (sells, name)"
    )
    rank_expr = "row_number() OVER (PARTITION BY report_date, sells ORDER BY leakage_amount DESC, name)"
    ranked = assign(_aggregate_daily_losses(unpivoted, "sells", "name"), rank=rank_expr)
    entry_expr = "struct(name AS seller_id, leaking_transactions AS count, leakage_amount AS amount)"
    sellers_expr = (
        f"collect_list(struct(rank, {entry_expr} AS entry)) FILTER (WHERE sells)"
    )
    metrics = columns(
        top_leakage_category="min_by(name, rank) FILTER (WHERE NOT sells)",
        top_leakage_seller="min_by(name, rank) FILTER (WHERE sells)",
        top_sellers=f"sort_array({sellers_expr}).entry",
    )
    return (
        ranked.filter(f"rank <= {TOP_SELLER_COUNT}")
        .groupBy("report_date")
        .agg(*metrics)
    )


def build_daily_summaries(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Combine all metrics for each day on which a sale or a finding was created."""
    sales_metrics = aggregate_daily_sales(sales).join(
        top_category_and_seller(sales), "report_date", "left"
    )
    return _fill_null_metrics(
        sales_metrics.join(aggregate_daily_findings(findings), "report_date", "full")
    )


def fill_missing_days(summaries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one summary per ``calendar`` date; missing days get zero metrics and no rankings."""
    return _fill_null_metrics(calendar.join(summaries, "report_date", "left"))


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Generate one ``report_date`` row for each day in the inclusive date range."""
    offsets = spark.range(
        (date_range.last - date_range.first).days + 1, numPartitions=1
    )
    return offsets.selectExpr(
        f"date_add(DATE '{date_range.first}', CAST(id AS int)) AS report_date"
    )


def build_date_range(summaries: DataFrame) -> DataFrame:
    """Generate one ``report_date`` row per day from the earliest to the latest summary."""
    date_bounds = summaries.selectExpr(
        "min(report_date) AS first", "max(report_date) AS last"
    )
    return date_bounds.selectExpr("explode(sequence(first, last)) AS report_date")


def _with_report_date(df: DataFrame) -> DataFrame:
    return assign(
        df.filter("created_at IS NOT NULL"), report_date="CAST(created_at AS date)"
    )


def _aggregate_daily_losses(sales: DataFrame, *group_cols: str) -> DataFrame:
    metrics = columns(
        leaking_transactions="count(*)", leakage_amount=sum_amounts("leakage_amount")
    )
    return (
        _with_report_date(sales.filter("has_leakage"))
        .groupBy("report_date", *group_cols)
        .agg(*metrics)
    )


def _fill_null_metrics(summaries: DataFrame) -> DataFrame:
    return assign(
        summaries.fillna(0),
        leakage_by_type=f"coalesce(leakage_by_type, CAST(map() AS {LEAKAGE_BY_TYPE_DTYPE}))",
        top_sellers=f"coalesce(top_sellers, CAST(array() AS {TOP_SELLERS_DTYPE}))",
    )
