"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, including any extra ones. See the operator each stage
calls for how it handles null, empty, very long and duplicate rows.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.near_dedup import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii import fit_span_model, redact
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.quality_rules import drop_rejected, fit_line_model
from tillwatch.llm.queries import BYTE_BPE_FILE, read_corpus_table
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.llm.workspace import workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return drop_rejected(docs, fit_line_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate group and drop documents with no lines left."""
    return _refresh_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped."""
    return _refresh_n_chars(
        redact(docs, fit_span_model(generate_synthetic_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per 2,048-token sequence."""
    return pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written to the shared directory and deleted once the next stage's output
    is written. Packing materializes its own output, so the result needs no intermediate files.
    """
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with ExitStack() as previous_stack:
        for _, stage in cleaning_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(workspace(spark)).save(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return packing_stage(spark, docs, sf_dir)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
