"""Read an external platform's orders, where one order can have lines from several suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import columns, prevent_inlining
from tillwatch.functions.money import MONEY_TYPE, TOTAL_TYPE
from tillwatch.schema import Table, unconstrained_fields
from tillwatch.sources.folders import read_tables

# Source schemas, limited to the columns that the audit needs.
ORDER_LINES = Table(
    "lineitem",
    key=(),
    fields=unconstrained_fields(
        l_orderkey="bigint",
        l_suppkey="bigint",
        l_extendedprice="double",
        l_tax="double",
    ),
)
ORDERS = Table(
    "orders",
    key=("o_orderkey",),
    fields=unconstrained_fields(o_orderkey="bigint", o_custkey="bigint"),
)
CUSTOMERS = Table(
    "customer",
    key=("c_custkey",),
    fields=unconstrained_fields(c_custkey="bigint", c_mktsegment="string"),
)

# Maps sales columns to SQL expressions over the output of ``read_supplier_orders``.
ORDER_MAPPING = {
    "id": "concat_ws('_', 'ext', l_orderkey, l_suppkey)",
    "seller_id": "l_suppkey",
    "buyer_id": "o_custkey",
    "category": "c_mktsegment",
    "product_type": "'external_order'",
    "gross_amount": "price",
    "commission_amount": "fee",
    "net_to_seller": f"try_cast(price - fee AS {TOTAL_TYPE})",
}


def read_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total ``price`` and ``fee`` per order and supplier, with the customer if known.

    The source has no fee column, so each line's tax rate is used as a proxy for the take rate.
    Lines with no supplier, or whose price or rate is not a valid monetary value, cannot be audited
    and are dropped.
    """
    order_lines, orders, customers = read_tables(
        spark, data_dir, ORDER_LINES, ORDERS, CUSTOMERS
    )
    amounts_expr = prevent_inlining(
        price=f"try_cast(l_extendedprice AS {MONEY_TYPE})",
        share=f"try_cast(l_tax AS {MONEY_TYPE})",
    )
    line_amounts = order_lines.selectExpr("l_orderkey", "l_suppkey", amounts_expr)
    agg_exprs = columns(
        price=f"try_cast(sum(price) AS {TOTAL_TYPE})",
        fee=f"try_cast(sum(price * share) AS {TOTAL_TYPE})",
    )
    buyers = orders.selectExpr("o_orderkey AS l_orderkey", "o_custkey")
    segments = customers.selectExpr("c_custkey AS o_custkey", "c_mktsegment")
    return (
        line_amounts.dropna(subset=["l_suppkey", "price", "share"])
        .groupBy("l_orderkey", "l_suppkey")
        .agg(*agg_exprs)
        .join(buyers, "l_orderkey", "left")
        .join(segments, "o_custkey", "left")
    )
