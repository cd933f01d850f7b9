"""Track each discount code's usage against its cap."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import assign, columns
from tillwatch.operators import discounts
from tillwatch.operators.ordering import with_row_number
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy

# A rule's current_uses counter excludes the stored sales, so each earlier sale adds one to it.
_PRIOR_USES = "coalesce(current_uses, 0) + use_number - 1"


def compute_running_usage(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Number each known code's uses chronologically and flag those made after it reached its cap."""
    usage_caps = rules.selectExpr("code AS discount_code", "current_uses", "max_uses")
    uses = sales.select("id", "discount_code", "created_at").join(
        usage_caps, "discount_code"
    )
    return _with_use_number(uses).selectExpr(
        "id AS transaction_id",
        "discount_code",
        "use_number",
        f"{_PRIOR_USES} AS prior_uses",
        "max_uses",
        f"coalesce({_PRIOR_USES} >= max_uses, false) AS exceeded",
    )


def findings_by_running_usage(
    sales: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return discount findings for all sales, checking caps against a running count of prior uses.

    The stored counter is the same for every use of a code. The running count also catches later
    uses of a code that reached its cap partway through the sales.
    """
    amount_cols = ("gross_amount", "commission_amount", "net_to_seller")
    uses = discounts.get_code_uses(
        sales.select("id", "discount_code", "created_at", *amount_cols), run_at
    )
    matched = discounts.match_discount_rule(_with_use_number(uses), rules)
    return discounts.build_discount_findings(
        assign(matched, current_uses=_PRIOR_USES), policy
    )


def count_uses(sales: DataFrame) -> DataFrame:
    """Return each code's usage count and last-used timestamp. Supports streaming input."""
    return (
        sales.filter("discount_code IS NOT NULL")
        .groupBy(*columns(code="discount_code"))
        .agg(*columns(new_uses="count(*)", last_used_at="max(created_at)"))
    )


def counters(usage_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add new uses to each known code's stored counter, and count how many exceed the cap."""
    totals = assign(
        usage_counts.join(rules.select("code", "current_uses", "max_uses"), "code"),
        total_uses="new_uses + coalesce(current_uses, 0)",
    )
    uses_over_cap = "least(new_uses, greatest(coalesce(total_uses - max_uses, 0), 0))"
    return assign(totals, uses_over_cap=uses_over_cap).drop("current_uses")


def _with_use_number(uses: DataFrame) -> DataFrame:
    return with_row_number(
        uses, ["discount_code"], [F.asc_nulls_last("created_at"), "id"], "use_number"
    )
