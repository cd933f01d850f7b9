"""Database-style insert validation: types, defaults, constraints and foreign keys."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import any_of, assign, quoted
from tillwatch.functions.times import timestamp_literal, utc_now
from tillwatch.operators.keys import unseen
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.schema import RUN_TIME, Field, Table

UNKNOWN_SALE = "unknown_transaction"


def default_value_sql(field: Field, run_at: datetime) -> str:
    """Return the SQL expression for a column's default value, used when a writer omits it."""
    default = timestamp_literal(run_at) if field.default == RUN_TIME else field.default
    return f"CAST({default} AS {field.dtype})"


def apply_defaults(
    df: DataFrame, table: Table, run_at: datetime | None = None
) -> DataFrame:
    """Add any missing table columns with their default values. Existing nulls are preserved."""
    now = run_at or utc_now()
    existing_cols = set(df.columns)
    missing_fields = [
        field for field in table.fields if field.name not in existing_cols
    ]
    return df.selectExpr(
        "*",
        *(
            f"{default_value_sql(field, now)} AS {field.name}"
            for field in missing_fields
        ),
    )


def violations(
    table: Table, subset: Collection[str] | None = None, **extra_conditions: str
) -> str:
    """Return a SQL expression for the comma-separated labels of the constraints a row violates.

    Nulls pass every constraint except ``missing_field``. ``subset`` restricts the null and length
    checks to the given columns, and ``extra_conditions`` adds violation conditions keyed by label.
    """
    fields = [field for field in table.fields if subset is None or field.name in subset]
    conditions = {
        "missing_field": any_of(
            f"{field.name} IS NULL" for field in fields if field.required
        ),
        "too_long": any_of(
            f"length({field.name}) > {field.max_length}"
            for field in fields
            if field.max_length
        ),
        **table.faults,
        **extra_conditions,
    }
    labels = ", ".join(
        f"IF({condition}, {quoted(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws(',', {labels})"


def check_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the table's schema and add ``violations``, which is empty for valid rows.

    A value that cannot be cast becomes null and is reported as ``wrong_type``.
    """
    input_types = dict(df.dtypes)
    casts = {
        field.name: f"try_cast({field.name} AS {field.stored_type})"
        for field in table.fields
        if input_types.get(field.name, field.dtype) != field.dtype
    }
    cast_failed = any_of(
        f"{name} IS NOT NULL AND {cast_expr} IS NULL"
        for name, cast_expr in casts.items()
    )
    typed_df = assign(df, _lost=cast_failed, **casts)
    return assign(
        typed_df, violations=violations(table, input_types, wrong_type="_lost")
    ).drop("_lost")


def find_unknown_sale_ids(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the distinct ``transaction_id`` values that have no matching sale."""
    referenced_ids = df.select("transaction_id")
    candidate_ids, _ = split_by_bloom_filter(
        sales.selectExpr("id AS transaction_id"), referenced_ids
    )
    return unseen(referenced_ids.distinct(), candidate_ids, ["transaction_id"])


def check_foreign_key(df: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """Append to ``violations`` for each row that references an ID from ``find_unknown_sale_ids``.

    ``unknown_ids`` is usually small. Materialize it first so Spark can see that and broadcast it.
    """
    violation_labels = unknown_ids.selectExpr(
        "transaction_id", f"{quoted(UNKNOWN_SALE)} AS _label"
    )
    existing_violations = (
        "nullif(violations, '')" if "violations" in df.columns else "NULL"
    )
    labelled = df.join(violation_labels, "transaction_id", "left")
    return assign(
        labelled, violations=f"concat_ws(',', {existing_violations}, _label)"
    ).drop("_label")


def split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the rejected rows with their ``violations``."""
    return df.filter("violations = ''").drop("violations"), df.filter(
        "violations != ''"
    )


def enforce_constraints(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Validate against the table, returning valid rows and rejected rows with all violations."""
    return split_valid_and_rejected(check_constraints(df, table))
