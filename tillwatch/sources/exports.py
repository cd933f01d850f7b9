"""Read sales from JSON Lines export files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import any_of, assign, prevent_inlining, quoted
from tillwatch.functions.json_text import is_explicit_null, cast_json_field
from tillwatch.operators.constraints import default_value_sql, violations
from tillwatch.operators.json_rows import UNREADABLE, parse_json_object
from tillwatch.tables import SALES

# Sort key that orders export lines by file name, then by position within the file.
LINE_ORDER_COLUMNS = ("file", "file_offset", "line_order")


def read_export(spark: SparkSession, export_dir: str, run_at: datetime) -> DataFrame:
    """Parse each non-blank line into a row and validate it against the sales schema.

    Missing fields take their defaults, while explicit nulls stay null. The result has the sales
    columns, ``LINE_ORDER_COLUMNS``, ``violations`` (empty for valid rows) and the raw ``line``
    (null for valid rows).
    """
    lines = spark.read.text(export_dir).filter("trim(value) != ''")
    lines = lines.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS file_offset",
        "monotonically_increasing_id() AS line_order",
    )
    parsed = parse_json_object(lines, "line", SALES.columns)
    column_exprs, type_mismatches = {}, []
    for field in SALES.fields:
        raw_value = f"item.{field.name}"
        column_exprs[field.name] = typed_value = cast_json_field(raw_value, field.dtype)
        if field.default != "NULL":
            is_absent = f"item IS NOT NULL AND {raw_value} IS NULL"
            column_exprs[field.name] = (
                f"IF({is_absent}, {default_value_sql(field, run_at)}, {typed_value})"
            )
        if field.dtype != "string":
            type_mismatches.append(
                f"{field.name} IS NULL AND NOT {is_explicit_null(raw_value)}"
            )
    violations_expr = violations(SALES, wrong_type=any_of(type_mismatches))
    validated = parsed.selectExpr("*", prevent_inlining(**column_exprs)).selectExpr(
        "*",
        prevent_inlining(
            violations=f"IF(item IS NULL, {quoted(UNREADABLE)}, {violations_expr})"
        ),
    )
    return assign(validated, line="IF(violations = '', NULL, line)").drop("item")
