"""Test the built-in queries and the corpus pipeline on the example tables."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_quality_rules import expected_counts, make_menu_line
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    collect_by_id,
    documents,
    replace_random_words,
    make_sentence,
    collect_rows,
)
from tillwatch.llm import queries
from tillwatch.llm.tokenizing import get_tokenizer_path


def read_column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(example_dir):
    return read_column_by_id(example_dir, "documents", "text")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def results(spark, example_dir):
    query_names = (
        "best_segmentations toxicity_scores quality_scores quality_verdicts packed_pieces"
        " stored_token_ids personal_data"
    ).split()

    def make_job(name):
        return lambda: collect_rows(getattr(queries, name)(spark, example_dir))

    return run_concurrently(**{name: make_job(name) for name in query_names})


def test_segmentation_round_trips_every_document(results, texts):
    rows = results["best_segmentations"]
    assert {row["doc_id"] for row in rows} == set(texts) and all(
        row["round_trip"] for row in rows
    )


@pytest.mark.parametrize(
    ("name", "label", "modulus", "remainder"),
    [("toxicity_scores", "toxic", 5, 0), ("quality_scores", "quality", 3, 1)],
)
def test_predicts_held_out_labels(
    results, example_dir, name, label, modulus, remainder
):
    labels = read_column_by_id(example_dir, "labels", label)
    for row in results[name]:
        assert row["held_out"] == (
            zlib.crc32(b"%d" % row["doc_id"]) % modulus == remainder
        )
    held_out_rows = [
        row for row in results[name] if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.95
    )


def test_quality_rules_match_expected_counts_and_unseen_labels(
    results, texts, example_dir
):
    labels = read_column_by_id(example_dir, "labels", "quality")
    rows = results["quality_verdicts"]
    assert all(
        expected_counts(texts[row["doc_id"]]).items() <= row.items() for row in rows
    )
    eval_rows = [
        row for row in rows if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.99


def test_packed_piece_checksums_match_token_ids(results, ids):
    for row in results["packed_pieces"]:
        ids_with_eos = [*ids[row["doc_id"]], 1]
        assert row["ids_crc32"] == checksum(
            ids_with_eos[row["start"] :][: row["length"]]
        )
        assert row["doc_tokens"] == len(ids_with_eos)
    n_tokens = sum(row["length"] for row in results["packed_pieces"])
    assert n_tokens == sum(len(token_ids) + 1 for token_ids in ids.values())
    assert n_tokens > 0.995 * 2048 * len(
        {row["sequence_id"] for row in results["packed_pieces"]}
    )


def test_token_ids_are_stored_contiguously_in_document_order(results, ids):
    offset = 0
    rows = {row["doc_id"]: row for row in results["stored_token_ids"]}
    for doc_id in sorted(ids):
        ids_with_eos = [*ids[doc_id], 2]
        assert list(rows[doc_id].values()) == [
            doc_id,
            offset,
            len(ids_with_eos),
            checksum(ids_with_eos),
        ]
        offset += len(ids_with_eos)


def unpack_sequences(sequences, tokenizer):
    pieces_by_doc = {}
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            piece_tokens = token_ids[piece["offset"] :][: piece["length"]]
            pieces_by_doc.setdefault(piece["doc_id"], {})[piece["start"]] = piece_tokens
    tokens_by_doc = {
        doc_id: [i for start in sorted(pieces) for i in pieces[start]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    article = make_sentence(1, 300)
    footer = make_sentence(2, 30)
    unique_text = make_sentence(3, 50)
    long_text = make_sentence(4, 20_000)
    # The email address is fictional.
    rows = [
        (1, f"{article}\n{footer}"),
        (
            2,
            f"{unique_text} Ask kim@example.org.\n{replace_random_words(footer, 1, 0)}",
        ),
    ]
    rows += [
        (3, article),
        (4, article.replace("a ", "a\n")),
        (5, make_menu_line(5, 60)),
        (6, long_text),
        (6, long_text),
    ]
    rows += [(None, make_sentence(7, 40)), *enumerate(EDGE_CASE_TEXTS, 10)]
    for name, case_rows in {"odd": rows, "empty": []}.items():
        docs = documents(spark, case_rows).selectExpr("*", "bigint(NULL) AS n_chars")
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")

    def make_job(name):
        return lambda: collect_rows(corpus_pipeline.run(spark, f"{tmp_path}/{name}"))

    def get_redacted_length():
        docs = documents(spark, ["to a@b.co"]).selectExpr("*", "9L AS n_chars")
        return collect_by_id(corpus_pipeline.redact_personal_data(spark, docs, ""))[0][
            "n_chars"
        ]

    actual = run_concurrently(
        odd=make_job("odd"), empty=make_job("empty"), length=get_redacted_length
    )
    expected = {
        1: f"{article}\n{footer}",
        2: f"{unique_text} Ask [EMAIL].",
        6: long_text,
    }
    assert unpack_sequences(actual["odd"], tokenizer) == expected
    assert (actual["empty"], actual["length"]) == ([], len("to [EMAIL]"))


def test_line_dedup_plans_contain_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    line = make_sentence("line", 60)
    original_write = DataFrameWriter.parquet
    docs = documents(spark, [line, f"ok\n{replace_random_words(line, 1, seed=1)}"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    rows = collect_by_id(queries.deduplicated_lines(spark, str(tmp_path)))
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == {0: line, 1: "ok"}
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Python" not in plans
