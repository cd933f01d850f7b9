"""DataFrame and SQL helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ["print_high", "print_low"]


def fingerprint(*columns: Column | str) -> list[Column]:
    """Hash the columns into a 128-bit join or grouping key, aliased as ``FINGERPRINT_COLUMNS``."""
    return [
        F.xxhash64(F.lit(name), *columns).alias(name) for name in FINGERPRINT_COLUMNS
    ]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces and backticks."""
    return f"`{name.replace('`', '``')}`"


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow table with unique keys, to avoid sorting the text side."""
    return lookup_df.hint("shuffle_hash")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Checks for duplicate ids first, to avoid shuffling the full table when they are already unique.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids_df = (
        non_null_df.groupBy(id_col)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    if not duplicate_ids_df.count():
        return non_null_df
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(id_col).orderBy(
        F.desc(content_col), F.struct("*").cast("string")
    )
    return (
        non_null_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    The binding shadows any column of the same name.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
