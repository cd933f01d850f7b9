"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates collapse into one record, which gets a MinHash signature over all its character
shingles. Records that collide in an LSH band are verified by Jaccard similarity and merged by
union-find, and each group keeps its first line. With the default ``sign_in_sql``, no Python runs
in any task. With ``sign_with_numpy``, verification also uses NumPy.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    unique_column_name,
    hint_hash_join,
    let,
    deduplicate_by_id,
    quoted,
)
from tillwatch.llm.line_signatures import (
    LineMatching,
    expand_with_numpy,
    measure_with_numpy,
    shingle_hashes,
    sign_in_sql,
    sign_with_numpy,
)
from tillwatch.llm.linking import Jaccard, group_similar
from tillwatch.llm.workspace import keep, workspace
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.operators.skew import repartition_for_skew_join

_SPLIT_LINES_SQL = r"split(text, '\n')"
_WHITE_SPACE = " \t\n\v\f\r"

SignatureFunction = Callable[[DataFrame, LineMatching], DataFrame]


def dedup_lines(
    docs: DataFrame,
    matching: LineMatching = LineMatching(),
    sign: SignatureFunction = sign_in_sql,
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text`` and zero-based ``removed_lines``.

    Each group of similar lines keeps its first occurrence, ordered by ``doc_id`` and line number.
    Blank lines are always kept, null text stays null, and text with every line removed becomes
    empty. Lines are compared without truncation. Rows with a null id are dropped, and for duplicate
    ids only the row with the greatest text is used. Empty input produces empty output.
    """
    return _apply_line_dedup(
        docs.select("doc_id", "text"), matching, sign, "removed_lines"
    )


def drop_repeated_lines(
    docs: DataFrame,
    matching: LineMatching = LineMatching(),
    sign: SignatureFunction = sign_in_sql,
) -> DataFrame:
    """Like ``dedup_lines``, but preserve the input columns and drop documents that become blank."""
    removed_col = unique_column_name(docs, "removed_lines")
    became_blank = (F.size(removed_col) > 0) & (_trim_whitespace(F.col("text")) == "")
    return (
        _apply_line_dedup(docs, matching, sign, removed_col)
        .filter(~became_blank)
        .drop(removed_col)
    )


def _apply_line_dedup(
    docs: DataFrame, matching: LineMatching, sign: SignatureFunction, removed_col: str
) -> DataFrame:
    docs = deduplicate_by_id(docs)
    duplicates_df = _find_duplicate_lines(
        docs.select("doc_id", "text"), matching, sign
    ).toDF("doc_id", removed_col)
    retained_indices_sql = f"array_except(sequence(0, size(lines) - 1), {removed_col})"
    deduped_text_sql = let(
        "lines",
        _SPLIT_LINES_SQL,
        rf"array_join(transform({retained_indices_sql}, n -> lines[n]), '\n')",
    )
    deduped_df = docs.join(hint_hash_join(duplicates_df), "doc_id", "left").withColumns(
        {
            "text": F.expr(f"IF({removed_col} IS NULL, text, {deduped_text_sql})"),
            removed_col: F.expr(f"coalesce({removed_col}, array())"),
        }
    )
    return deduped_df.select(*map(quoted, docs.columns), removed_col)


def _find_duplicate_lines(
    docs: DataFrame, matching: LineMatching, sign: SignatureFunction
) -> DataFrame:
    """Return the line numbers to remove, for each document that has any."""
    with workspace(docs.sparkSession) as work:
        lines_df = _explode_lines(docs, matching)
        signatures_df = sign(_get_distinct_lines(lines_df), matching)
        distinct_df = work.save(
            signatures_df.withColumn("id", F.monotonically_increasing_id())
        )
        roots_df = group_similar(
            work,
            distinct_df,
            partial(_fetch_line_texts, docs),
            _build_jaccard(matching, sign),
        )
        canonical_df = work.save(_select_canonical_lines(distinct_df, roots_df))
        candidates_df, _ = split_by_bloom_filter(
            lines_df.drop("text"), canonical_df.select(*FINGERPRINT_COLUMNS)
        )
        occurrences_df = candidates_df.join(canonical_df, FINGERPRINT_COLUMNS)
        line_numbers = F.sort_array(F.collect_list("line_no")).alias("line_numbers")
        return keep(
            occurrences_df.filter("(doc_id, line_no) != keeper")
            .groupBy("doc_id")
            .agg(line_numbers)
        )


def _build_jaccard(matching: LineMatching, sign: SignatureFunction) -> Jaccard:
    """Build the Jaccard verifier, shingling candidates with NumPy if the signatures use NumPy."""
    numpy_steps = (
        (measure_with_numpy, expand_with_numpy) if sign is sign_with_numpy else ()
    )
    bound_steps = (partial(step, matching=matching) for step in numpy_steps)
    return Jaccard(matching.threshold, partial(shingle_hashes, matching), *bound_steps)


def _explode_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    exploded_df = docs.selectExpr(
        "doc_id", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, line)"
    )
    lines_df = exploded_df.select(
        "doc_id", "line_no", _trim_whitespace(F.col("line")).alias("text")
    )
    has_min_length = F.substring("text", matching.min_chars, 1) != ""
    return lines_df.filter(has_min_length).select("*", *fingerprint("text"))


def _get_distinct_lines(lines_df: DataFrame) -> DataFrame:
    """Return each distinct line with its first occurrence and its number of ``copies``."""
    distinct_df = lines_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.expr("min(struct(doc_id, line_no, text)) AS first"),
        F.expr("count(*) AS copies"),
    )
    return distinct_df.select(*FINGERPRINT_COLUMNS, "first.*", "copies")


def _fetch_line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Fetch the text of the lines in ``wanted``, splitting each source document only once."""
    positions_df = wanted.groupBy("doc_id").agg(
        F.expr("collect_list(struct(id, line_no)) AS places")
    )
    extract_sql = "transform(places, place -> struct(place.id AS id, lines[place.line_no] AS line))"
    candidates_df, _ = split_by_bloom_filter(docs, wanted.select("doc_id"))
    matched_df = candidates_df.join(hint_hash_join(positions_df), "doc_id")
    lines_df = matched_df.selectExpr(
        f"inline({let('lines', _SPLIT_LINES_SQL, extract_sql)})"
    )
    return lines_df.select("id", _trim_whitespace(F.col("line")).alias("payload"))


def _select_canonical_lines(lines_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Map each distinct line that has exact or near duplicates to its canonical occurrence."""
    members_df = roots_df.unionByName(
        roots_df.selectExpr("root AS id", "root").distinct()
    )
    possible_members_df, ungrouped_df = split_by_bloom_filter(
        lines_df, members_df.select("id")
    )
    candidates_df = possible_members_df.unionByName(ungrouped_df.filter("copies > 1"))
    duplicates_df = candidates_df.join(members_df, "id", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    grouped_df = duplicates_df.withColumn("root", F.coalesce("root", "id"))
    canonical_df = grouped_df.groupBy("root").agg(
        F.expr("min(struct(doc_id, line_no)) AS keeper")
    )
    return grouped_df.join(repartition_for_skew_join(canonical_df), "root").select(
        *FINGERPRINT_COLUMNS, "keeper"
    )


def _trim_whitespace(text: Column) -> Column:
    """Trim ASCII whitespace, checking both ends first because ``btrim`` scans the whole string."""
    end_bytes = (F.substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    return F.when(F.least(*end_bytes) > F.lit(b" "), text).otherwise(
        F.btrim(text, F.lit(_WHITE_SPACE))
    )
