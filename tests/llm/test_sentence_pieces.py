"""Test n-best segmentation against a full-lattice reference search, and decoding via round trips."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_sentence, collect_rows
from tillwatch.llm.piece_lattice import AS_BYTES
from tillwatch.llm.sentence_pieces import decode_ids, encode_n_best, load_segmenter
from tillwatch.llm.tokenizing import get_tokenizer_path

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "aa",
    "station",
    " ",
    "  ",
    "\n",
    "é",
    "日",
    "𝔘",
    "▁",
    "1",
    ".",
]
SHORT_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def segmenter(path):
    return load_segmenter(Path(path).read_bytes())


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def best_scores(model, text, n):
    """Return the top ``n`` scores by dynamic programming over prefixes, ignoring word boundaries."""
    text, prefix_scores = text and f" {text}", [[0.0]]
    for end in range(1, len(text) + 1):
        edges = {end - 1: AS_BYTES}
        edges |= {
            s: model.pieces[text[s:end]]
            for s in range(end)
            if text[s:end] in model.pieces
        }
        candidates = [
            score + model.scores[piece]
            for s, piece in edges.items()
            for score in prefix_scores[s]
        ]
        prefix_scores.append(sorted(candidates, reverse=True)[:n])
    return prefix_scores[-1]


def score_token_ids(model, ids):
    """Sum the token scores, counting each byte-fallback character once, at its leading byte."""
    leading_byte_ids = {*model.byte_ids[:0x80], *model.byte_ids[0xC0:]}
    pieces = [piece for piece in ids if piece not in model.byte_ids[0x80:0xC0]]
    return sum(
        model.scores[AS_BYTES if piece in leading_byte_ids else piece]
        for piece in pieces
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(SHORT_TEXTS, min_size=1, max_size=4), st.sampled_from([1, 2, 4, 30]))
def test_n_best_returns_top_segmentations_in_score_order(segmenter, library, texts, n):
    results = segmenter.n_best(pa.array(texts), n).to_pylist()
    for text_index, text in enumerate(texts):
        text_rows = [row for row in results if row["owner"] == text_index]
        assert [row["score"] for row in text_rows] == best_scores(
            segmenter.model, text, n
        )
        assert (
            len({tuple(row["ids"]) for row in text_rows})
            == len(text_rows)
            == text_rows[-1]["rank"]
        )
        for row in text_rows:
            assert score_token_ids(segmenter.model, row["ids"]) == row["score"]
            assert library.decode(row["ids"]) == text


def test_segmentation_matches_sentencepiece_for_common_words(segmenter, library):
    text = "The people of the city said that it was very good."
    assert segmenter.n_best(pa.array([text]), 1)["ids"].to_pylist() == [
        library.encode(text)
    ]


def test_all_segmentations_decode_to_original_text(spark, path):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, make_sentence("long", 30_000), "a" * 5_000])
    ) | {None: "nameless"}
    encoded_df = encode_n_best(
        documents(spark, [*texts.items(), (9, texts[9])]), path, n_best=3
    )
    rows = collect_rows(decode_ids(encoded_df, path))
    assert all(
        row["round_trip"] and row["text"] == (texts[row["doc_id"]] or "")
        for row in rows
    )

    def get_ranks(doc_id):
        return sorted(row["rank"] for row in rows if row["doc_id"] == doc_id)

    assert get_ranks(0) == get_ranks(1) == [1]
    assert get_ranks(None) == get_ranks(11) == get_ranks(12) == [1, 2, 3]
    assert get_ranks(9) == [1, 1, 2, 2, 3, 3]


def test_decode_handles_control_ids_nulls_and_invalid_utf8(spark, path, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a b"), 2],
        [library.piece_to_id("<0xC3>"), None],
    ]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    assert [row["text"] for row in collect_rows(decode_ids(df, path))] == [
        "",
        "",
        "a b",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert collect_rows(encode_n_best(documents(spark, []), path)) == []
