"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.embedding_dedup import find_embedding_duplicates
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.near_dedup import find_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii import detect_pii, fit_span_model
from tillwatch.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    CandidateGenerator,
)
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.quality_classifier import fit_quality, score_quality
from tillwatch.llm.quality_rules import fit_line_model, evaluate_documents
from tillwatch.llm.sentence_pieces import encode_n_best
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.llm.toxicity import fit_toxicity, score_toxicity
from tillwatch.runtime.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Holdout predicates: matching documents are excluded from training and reserved for evaluation.
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 = 1"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four SentencePiece segmentations, with a round-trip check."""
    return encode_n_best(
        read_corpus_table(spark, data_dir), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    sequences = pack_documents(
        read_corpus_table(spark, data_dir), get_tokenizer_path(BYTE_BPE_FILE)
    )
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back and summarise each document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(docs, output_dir, get_tokenizer_path(BYTE_BPE_FILE), end_id=2)
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label and its connected component."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the high-confidence spans."""

    def filter_spans_sql(kind: str) -> str:
        return f"filter(spans, span -> span.kind = '{kind}')"

    def serialize_spans_sql(generators: tuple[CandidateGenerator, ...]) -> str:
        spans_sql = (
            f"concat({', '.join(filter_spans_sql(gen.kind) for gen in generators)})"
        )
        format_sql = "span -> concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans_sql}, {format_sql}), ',')"

    model = fit_span_model(generate_synthetic_examples(spark))
    return detect_pii(read_corpus_table(spark, data_dir), model).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans_sql(gen.kind)})) AS n_{gen.kind}"
            for gen in HIGH_CONFIDENCE_GENERATORS
        ),
        f"sha2({serialize_spans_sql(HIGH_CONFIDENCE_GENERATORS)}, 256) AS base_sha256",
        f"{serialize_spans_sql(HIGH_CONFIDENCE_GENERATORS + AMBIGUOUS_GENERATORS)} AS spans",
        "redacted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, content ratio and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_documents(docs, fit_line_model(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    return _with_held_out_flag(score_toxicity(docs, model), TOXICITY_HELD_OUT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )
    return _with_held_out_flag(score_quality(docs, model), QUALITY_HELD_OUT)


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~F.expr(held_out)).select(
        "doc_id", F.col(column).alias("label")
    )


def _with_held_out_flag(scores: DataFrame, held_out: str) -> DataFrame:
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "score", "predicted")
