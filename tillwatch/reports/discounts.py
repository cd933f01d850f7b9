"""Reports on discount code cost, usage and coordinated abuse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import case_when, columns, is_in
from tillwatch.functions.money import as_total, percentage, sum_amounts
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.components import connected_components
from tillwatch.operators.discounts import DISCOUNT_GIVEN
from tillwatch.operators.skew import salted_join
from tillwatch.runtime.scratch import materialize
from tillwatch.vocabulary import DISCOUNT_TYPES


def summarize_code_usage(rules: DataFrame, run_at: datetime) -> DataFrame:
    """Return each code's usage and redemption status, ordered by usage count descending."""
    usage_pct = percentage("current_uses", "max_uses", places=1, dtype="decimal(18,1)")
    status = case_when(
        [
            (f"valid_until < {timestamp_literal(run_at)}", "'Expired'"),
            ("current_uses >= max_uses", "'Maxed Out'"),
        ],
        otherwise="'Active'",
    )
    report = rules.selectExpr(
        "code",
        "discount_type",
        "discount_value",
        "current_uses",
        "max_uses",
        f"{usage_pct} AS usage_percentage",
        "valid_until",
        f"{status} AS status",
    )
    return report.orderBy(F.desc("current_uses"), "code")


def get_code_misuse_findings(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Return stored misuse findings for known codes, ordered by sale time descending."""
    misuse_types = [kind for kind in DISCOUNT_TYPES if kind != "invalid_code"]
    misuse_findings = findings.filter(is_in("leakage_type", misuse_types)).drop(
        "created_at"
    )
    discounted_sales = sales.filter("discount_code IS NOT NULL").selectExpr(
        "id AS transaction_id", "discount_code", "gross_amount", "created_at"
    )
    report = misuse_findings.join(discounted_sales, "transaction_id").selectExpr(
        "id AS finding_id",
        "transaction_id",
        "discount_code",
        "gross_amount",
        "leakage_type",
        "description",
        "created_at",
    )
    return report.orderBy(F.desc("created_at"), "finding_id")


def summarize_cost_by_code(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the actual and expected discount totals per code, including unknown codes.

    The expected discount depends only on per-code totals, so sales are aggregated before the join.
    """
    agg_exprs = columns(
        uses="count(*)",
        buyers="count(DISTINCT buyer_id)",
        gross=sum_amounts("gross_amount"),
        discount_given=sum_amounts(DISCOUNT_GIVEN),
    )
    code_totals = (
        sales.filter("discount_code IS NOT NULL")
        .groupBy("discount_code")
        .agg(*agg_exprs)
    )
    terms = rules.selectExpr("code AS discount_code", "discount_type", "discount_value")
    expected_discount = (
        "discount_value * IF(discount_type = 'percentage', gross * 0.01, uses)"
    )
    return code_totals.join(terms, "discount_code", "left").selectExpr(
        "discount_code",
        "discount_type IS NOT NULL AS has_rule",
        "uses",
        "buyers",
        "discount_given",
        f"{as_total(expected_discount)} AS discount_due",
    )


def find_abuse_rings(
    sales: DataFrame, findings: DataFrame, min_shared_sales: int = 2
) -> DataFrame:
    """Group buyers and sellers connected by repeated discount misuse into abuse rings.

    An edge links a buyer and a seller who share at least ``min_shared_sales`` sales with a discount
    finding. Each ring is a connected component, identified by its minimum seller id.
    """
    discount_findings = findings.filter(is_in("leakage_type", DISCOUNT_TYPES))
    edges = materialize(
        sales.join(
            discount_findings.selectExpr("transaction_id AS id").distinct(),
            "id",
            "left_semi",
        )
        .groupBy("buyer_id", "seller_id")
        .agg(*columns(sales="count(*)"))
        .filter(f"sales >= {min_shared_sales}")
    )
    unpivot_expr = "stack(2, 'buyer', buyer_id, 0L, 'seller', seller_id, sales)"
    members = materialize(
        _with_ring_id(edges)
        .selectExpr("ring", f"{unpivot_expr} AS (member_role, member_id, sales)")
        .groupBy("ring", "member_role", "member_id")
        .agg(*columns(sales="sum(sales)"))
    )
    agg_exprs = columns(
        ring_id="min(member_id) FILTER (WHERE member_role = 'seller')",
        ring_members="count(*)",
        ring_sales="sum(sales)",
    )
    rings = members.groupBy("ring").agg(*agg_exprs)
    return salted_join(members, rings, ["ring"], spread_by=["member_id"]).drop(
        "ring", "sales"
    )


def _with_ring_id(edges: DataFrame) -> DataFrame:
    """Add each edge's ring id, mapping buyers to their minimum seller id to shrink the graph."""
    representatives = edges.groupBy("buyer_id").agg(*columns(stand_in="min(seller_id)"))
    seller_edges = salted_join(
        edges, representatives, ["buyer_id"], spread_by=["seller_id"]
    )
    components = connected_components(
        seller_edges.selectExpr("stand_in AS a", "seller_id AS b")
    )
    labelled = edges.join(
        components.withColumnRenamed("node", "seller_id"), "seller_id", "left"
    )
    return labelled.selectExpr(*edges.columns, "coalesce(component, seller_id) AS ring")
