"""Lookup queries for inspecting a store's contents and most recent records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import columns, like_any, quoted
from tillwatch.functions.money import as_total, format_dollars
from tillwatch.functions.times import DateRange
from tillwatch.operators.ordering import rank_top_n
from tillwatch.schema import Table
from tillwatch.tables import FINDINGS, SALES, SUMMARIES

TREND_COLUMNS = (
    "report_date",
    "total_transactions",
    "transactions_with_leakage",
    "leakage_percentage",
    "total_leakage_amount",
    "total_findings",
)

_DISPLAY_COLUMNS = (
    "concat(leakage_percentage, '%') AS leakage_pct",
    f"{format_dollars('total_leakage_amount')} AS total_leakage",
)


def get_row_counts(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its name in ``label_col``."""
    counts = [
        df.selectExpr(f"{quoted(name)} AS {label_col}", "count(*) AS row_count")
        for name, df in dfs_by_name.items()
    ]
    return _union_by_name(*counts)


def recent_daily_stats(
    summaries: DataFrame, run_at: datetime, lookback_days: int = 30
) -> DataFrame:
    """Return daily trend metrics starting ``lookback_days`` days before the run, newest first."""
    start_date = DateRange.before(run_at, lookback_days).first
    recent_summaries = summaries.filter(
        f"report_date >= DATE '{start_date}'"
    ).selectExpr(*TREND_COLUMNS)
    return recent_summaries.orderBy(F.desc("report_date"))


def get_daily_trend(summaries: DataFrame) -> DataFrame:
    """Return the trend metrics of the daily summaries, oldest first."""
    return summaries.selectExpr(*TREND_COLUMNS).orderBy("report_date")


def format_summaries(summaries: DataFrame) -> DataFrame:
    """Return daily summaries with the percentage and amount formatted for display, newest first."""
    formatted = summaries.selectExpr(
        "report_date",
        "total_transactions",
        "transactions_with_leakage",
        *_DISPLAY_COLUMNS,
        "total_findings",
        "critical_findings",
        "high_findings",
        "top_leakage_category",
    )
    return formatted.orderBy(F.desc("report_date"))


def get_stored_summaries(summaries: DataFrame, run_at: datetime) -> DataFrame:
    """Return stored summaries with flags for the 7-day and 30-day report windows, newest first."""
    recency_flags = (
        f"report_date >= DATE '{DateRange.before(run_at, days).first}' AS in_last_{days}_days"
        for days in (7, 30)
    )
    detail_cols = "critical_findings", "high_findings", "top_leakage_category"
    formatted = summaries.selectExpr(
        *TREND_COLUMNS, *detail_cols, *_DISPLAY_COLUMNS, *recency_flags
    )
    return formatted.orderBy(F.desc("report_date"))


def get_active_rules(pricing_rules: DataFrame, discount_rules: DataFrame) -> DataFrame:
    """Return active pricing rules and discount codes, ignoring validity dates and usage limits."""
    active_pricing = pricing_rules.filter("is_active").selectExpr(
        "'pricing' AS rule_kind",
        "id AS rule_id",
        "category",
        "product_type",
        "base_take_rate",
        "minimum_price",
    )
    active_discounts = discount_rules.filter("is_active").selectExpr(
        "'discount' AS rule_kind",
        "id AS rule_id",
        "code",
        "discount_type",
        "discount_value",
        "current_uses",
        "max_uses",
        "valid_until",
    )
    return _union_by_name(active_pricing, active_discounts)


def find_records_by_id_pattern(
    sales: DataFrame, findings: DataFrame, id_patterns: Sequence[str]
) -> DataFrame:
    """Return the sales and findings whose transaction ID matches any of the LIKE patterns."""
    matching_sales = sales.filter(like_any("id", id_patterns)).selectExpr(
        *_record_id_columns(SALES),
        "id AS transaction_id",
        "leakage_amount",
        "category",
        "gross_amount",
        "commission_amount",
        "has_leakage",
    )
    matching_findings = findings.filter(
        like_any("transaction_id", id_patterns)
    ).selectExpr(
        *_record_id_columns(FINDINGS),
        "transaction_id",
        "leakage_amount",
        "leakage_type",
        "severity",
        "status",
    )
    return _union_by_name(matching_sales, matching_findings)


def build_dataset_overview(
    pricing_rules: DataFrame,
    discount_rules: DataFrame,
    sales: DataFrame,
    findings: DataFrame,
    sample_patterns: Sequence[str],
) -> DataFrame:
    """Return one row counting active rules, active discounts and sample records to verify a load."""
    subsets = {
        "active_pricing_rules": pricing_rules.filter("is_active"),
        "active_discounts": discount_rules.filter("is_active"),
        "sample_transactions": sales.filter(like_any("id", sample_patterns)),
        "sample_findings": findings.filter(like_any("transaction_id", sample_patterns)),
    }
    labels = _union_by_name(
        *(df.selectExpr(f"{quoted(name)} AS part") for name, df in subsets.items())
    )
    return labels.agg(
        *columns(**{name: f"count_if(part = {quoted(name)})" for name in subsets})
    )


def get_latest_records(
    findings: DataFrame, sales: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the latest 20 findings, 10 sales and 7 summaries as a data freshness check."""
    return _union_by_name(
        get_latest_table_rows(
            findings, FINDINGS, "created_at", "leakage_amount", limit=20
        ),
        get_latest_table_rows(sales, SALES, "created_at", "leakage_amount", limit=10),
        get_latest_table_rows(
            summaries, SUMMARIES, "report_date", "total_leakage_amount", limit=7
        ),
    )


def get_latest_table_rows(
    df: DataFrame, table: Table, time_col: str, amount_col: str, limit: int
) -> DataFrame:
    """Return the ID, timestamp and amount of a table's latest rows. Null timestamps sort last."""
    table_name_expr, record_id_expr = _record_id_columns(table)
    return rank_top_n(df, [F.desc(time_col), "id"], limit, "recency_rank").selectExpr(
        table_name_expr,
        "recency_rank",
        record_id_expr,
        f"CAST({time_col} AS timestamp_ntz) AS record_time",
        f"{as_total(amount_col)} AS amount",
    )


def _record_id_columns(table: Table) -> tuple[str, str]:
    return f"{quoted(table.name)} AS table_name", "CAST(id AS string) AS record_id"


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
