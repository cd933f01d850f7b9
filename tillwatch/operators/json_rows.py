"""Parse a JSON string column into rows with one ``item`` per object.

An item is a struct with one string per declared field, ready for ``cast_json_field``. Missing
fields are null. Each JSON string is parsed once, regardless of downstream projections or filters.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillwatch.functions import json_text
from tillwatch.functions.expressions import assign, prevent_inlining, quoted

UNREADABLE = "unreadable"


def parse_json_object(
    df: DataFrame, json_col: str, fields: Collection[str]
) -> DataFrame:
    """Add an ``item`` column, which is null unless ``json_col`` holds exactly one JSON object."""
    parsed, value_sql = _parsed(df, json_col, _string_schema(fields))
    return parsed.selectExpr(*df.columns, prevent_inlining(item=value_sql))


def explode_json_objects(
    df: DataFrame, json_col: str, fields: Collection[str]
) -> DataFrame:
    """Explode a JSON object or array of objects into rows with ``item`` and ``item_index``.

    Any other input produces a single row with a null item.
    """
    is_object = f"{json_col} RLIKE " + quoted(r"\A\s*\{")
    array_sql = f"IF({is_object}, concat('[', {json_col}, ']'), {json_col})"
    parsed, value_sql = _parsed(df, array_sql, f"array<{_string_schema(fields)}>")
    is_valid = f"IF({is_object}, size({value_sql}) = 1, forall({value_sql}, one -> one IS NOT NULL))"
    objects_sql = f"IF({is_valid}, {value_sql}, array(NULL))"
    return parsed.selectExpr(
        *df.columns, f"posexplode({objects_sql}) AS (item_index, item)"
    )


def _parsed(df: DataFrame, json_sql: str, dtype: str) -> tuple[DataFrame, str]:
    """Return ``df`` with a ``_parsed`` column, and a SQL expression that extracts its value."""
    parsed_sql = json_text.parse_with_sentinel(
        json_text.mark_json_literals(json_sql), dtype
    )
    return assign(df, _parsed=parsed_sql), json_text.extract_valid_value(
        "_parsed", dtype
    )


def _string_schema(fields: Collection[str]) -> str:
    """Build an all-string schema, so a type mismatch cannot invalidate an object or its array."""
    return f"struct<{', '.join(f'{name}: string' for name in (*fields, json_text.SENTINEL_FIELD))}>"
