"""Parse raw posts, requests and rows from other platforms into typed, validated records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import (
    assign,
    case_when,
    columns,
    prevent_inlining,
    quoted,
)
from tillwatch.functions.json_text import cast_json_field
from tillwatch.functions.money import MONEY_TYPE, RATE_TYPE
from tillwatch.operators.constraints import (
    apply_defaults,
    check_constraints,
    violations,
)
from tillwatch.operators.json_rows import (
    UNREADABLE,
    explode_json_objects,
    parse_json_object,
)
from tillwatch.operators.keys import first_per_key
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.operators.skew import salted_join
from tillwatch.runtime.scratch import materialize
from tillwatch.tables import SALES

# The sale payload schema, and the two fields that are renamed in the sales table.
PAYLOAD_FIELDS = {
    "id": "string",
    "seller_id": "string",
    "buyer_id": "string",
    "category": "string",
    "product_type": "string",
    "amount": MONEY_TYPE,
    "commission": MONEY_TYPE,
    "commission_rate": RATE_TYPE,
    "net_to_seller": MONEY_TYPE,
    "discount_code": "string",
    "is_free_trial": "boolean",
}
RENAMED_FIELDS = {"amount": "gross_amount", "commission": "commission_amount"}
PAYLOAD_COLUMNS = tuple(RENAMED_FIELDS.get(name, name) for name in PAYLOAD_FIELDS)

# The schema of a discount code validation request.
DISCOUNT_REQUEST_FIELDS = {
    "transaction_id": "string",
    "discount_code": "string",
    "gross_amount": MONEY_TYPE,
    "commission_amount": MONEY_TYPE,
    "net_to_seller": MONEY_TYPE,
}

# Deduplication order: when payloads share an id, the first one becomes the sale.
ARRIVAL_ORDER = ("received_at", "post_id", "item_index")


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse posts into one typed row per payload, or a single row if the body is not ``readable``.

    ``violations`` says why the sales table would reject the row, and is empty for a valid row.
    There is no shuffle, so duplicate posts produce duplicate rows.
    """
    field_exprs = {
        RENAMED_FIELDS.get(name, name): cast_json_field(f"item.{name}", dtype)
        for name, dtype in PAYLOAD_FIELDS.items()
    }
    payloads = explode_json_objects(posts, "body", PAYLOAD_FIELDS).selectExpr(
        "post_id",
        "item_index",
        "received_at",
        prevent_inlining(**field_exprs, readable="item IS NOT NULL"),
    )
    return assign(
        payloads,
        discount_code="nullif(discount_code, '')",
        is_free_trial="coalesce(is_free_trial, false)",
        violations=f"IF(readable, {violations(SALES)}, {quoted(UNREADABLE)})",
    )


def get_rejected_posts(posts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per post that has invalid payloads, with its raw body and ``rejections``.

    Each ``rejections`` array is bounded by the size of a single post body.
    """
    invalid = payloads.filter("violations != ''")
    rejections = invalid.groupBy("post_id").agg(
        *columns(
            rejections="sort_array(collect_set(struct(item_index, id, violations)))"
        )
    )
    candidates, _ = split_by_bloom_filter(posts, invalid.select("post_id"))
    # With few rejections, Spark applies this semi join first and shuffles only rejected bodies.
    bodies = candidates.dropDuplicates(["post_id"]).join(
        rejections, "post_id", "left_semi"
    )
    return bodies.join(rejections, "post_id")


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Return the first valid payload per id as a pending sale, created at its ``received_at``."""
    valid = assign(payloads.filter("violations = ''"), created_at="received_at")
    deduplicated = first_per_key(
        valid, ["id"], ARRIVAL_ORDER, keep=(*PAYLOAD_COLUMNS, "created_at")
    )
    return apply_defaults(deduplicated, SALES)


def find_duplicate_payloads(posts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return valid payloads whose id is already used by a stored sale or an earlier payload.

    ``conflicting`` indicates whether the payload differs from the retained sale.
    """
    payload_sql, arrival_sql = (
        f"struct({', '.join(names)})" for names in (PAYLOAD_COLUMNS, ARRIVAL_ORDER)
    )
    valid = parse_posts(posts).filter("violations = ''")
    payloads = materialize(
        valid.select("id", *columns(arrival=arrival_sql, facts=payload_sql)).distinct()
    )
    matched_sales = sales.join(payloads.select("id").distinct(), "id", "left_semi")
    stored = matched_sales.fillna({"is_free_trial": False}).selectExpr(
        "id", f"{payload_sql} AS stored"
    )
    duplicate_groups = (
        payloads.groupBy("id")
        .agg(*columns(sent="count(*)", first="min_by(struct(arrival, facts), arrival)"))
        .join(stored, "id", "left")
        .filter("sent > 1 OR stored IS NOT NULL")
    )
    return (
        salted_join(payloads, duplicate_groups, ["id"], spread_by=["arrival"])
        .filter("stored IS NOT NULL OR arrival != first.arrival")
        .selectExpr(
            "arrival.post_id",
            "arrival.item_index",
            "id",
            "IF(stored IS NULL, 'repeated', 'already_stored') AS reason",
            "NOT facts <=> coalesce(stored, first.facts) AS conflicting",
        )
    )


def find_resent_sales(posts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each stored sale's latest valid payload as a pending sale, if its values changed.

    The stored price is included as ``previous_gross_amount``.
    """
    payload_sql, arrival_sql = (
        f"struct({', '.join(names)})" for names in (PAYLOAD_COLUMNS, ARRIVAL_ORDER)
    )
    valid_by_id = parse_posts(posts).filter("violations = ''").groupBy("id")
    latest = valid_by_id.agg(
        *columns(
            sent=f"max_by({payload_sql}, {arrival_sql})", created_at="max(received_at)"
        )
    )
    stored = sales.fillna({"is_free_trial": False}).selectExpr(
        "id", f"{payload_sql} AS stored"
    )
    changed = latest.join(stored, "id").filter("NOT sent <=> stored")
    resent = changed.selectExpr(
        "sent.*", "created_at", "stored.gross_amount previous_gross_amount"
    )
    return apply_defaults(resent, SALES)


def parse_discount_requests(requests: DataFrame) -> DataFrame:
    """Parse and deduplicate discount requests, adding ``violations`` (empty if valid).

    A valid request has a transaction id and a discount code; its amounts may be null. The raw
    ``body`` is retained only for invalid requests.
    """
    field_exprs = {
        name: cast_json_field(f"item.{name}", dtype)
        for name, dtype in DISCOUNT_REQUEST_FIELDS.items()
    }
    violations_sql = case_when(
        [
            ("item IS NULL", quoted(UNREADABLE)),
            (
                f"{field_exprs['transaction_id']} != '' AND {field_exprs['discount_code']} != ''",
                "''",
            ),
        ],
        otherwise="'missing_field'",
    )
    parsed = parse_json_object(requests, "body", DISCOUNT_REQUEST_FIELDS).selectExpr(
        "request_id",
        "received_at",
        "body",
        prevent_inlining(**field_exprs, violations=violations_sql),
    )
    return assign(parsed, body="IF(violations = '', NULL, body)").distinct()


def get_requested_uses(parsed_requests: DataFrame) -> DataFrame:
    """Convert valid requests to discount code uses, with ``used_at`` set to ``received_at``."""
    valid = parsed_requests.filter("violations = ''").drop("body", "violations")
    return assign(valid, used_at="received_at")


def get_requested_sales(
    sales: DataFrame, requests: DataFrame, **aggregations: str
) -> DataFrame:
    """Return one row per sale referenced by a validation request, shuffling few other sales.

    ``aggregations`` adds named aggregates over each sale's requests.
    """
    requested_ids = requests.selectExpr("transaction_id AS id")
    candidates, _ = split_by_bloom_filter(sales, requested_ids)
    if aggregations:
        per_sale = requests.groupBy(*columns(id="transaction_id")).agg(
            *columns(**aggregations)
        )
        return candidates.join(per_sale, "id")
    return candidates.join(requested_ids.distinct(), "id", "left_semi")


def build_validation_requests(sales: DataFrame) -> DataFrame:
    """Build one validation request per sale. Hashing the sale id keeps ids stable on a resend."""
    return sales.selectExpr(
        "xxhash64(id) AS request_id",
        "created_at AS received_at",
        "id AS transaction_id",
        "CAST(NULL AS string) AS transaction_data",
    )


def map_source_to_sales(
    source_df: DataFrame, mapping: Mapping[str, str], run_at: datetime
) -> DataFrame:
    """Map an external source to the sales schema, computing ``violations`` as for native sales.

    ``mapping`` maps sales columns to SQL expressions over the source's columns; unmapped columns
    use their defaults. The ``mapped`` struct preserves the values before casting, so an amount
    that overflows its sales column can still be reported.
    """
    unknown_cols = sorted(set(mapping) - set(SALES.columns))
    if unknown_cols:
        raise ValueError(f"a sale has no column {', '.join(unknown_cols)}")
    sales = source_df.select(*columns(**mapping)).selectExpr("*", "struct(*) AS mapped")
    return check_constraints(apply_defaults(sales, SALES, run_at), SALES)
