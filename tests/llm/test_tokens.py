"""Test tokenization, packing and bit-packed files using a reference tokenizer and round trips."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    documents,
    make_sentence,
    collect_rows,
)
from tillwatch.llm.packing import PackingConfig, Piece, pack_best_fit, pack_documents
from tillwatch.llm.token_files import read_manifest, read_token_files, write_token_files
from tillwatch.llm.token_shards import (
    CorruptShardError,
    ShardReader,
    ShardWriter,
    pack_bits,
    unpack_bits,
)
from tillwatch.llm.tokenizing import Encoder, get_tokenizer_path

TEXTS = [
    *(make_sentence(n, 1 + n * 7 % 90) for n in range(200)),
    make_sentence("long", 30_000),
    *EDGE_CASE_TEXTS,
]
ROWS = list(zip(Random(0).sample(range(-300, 300), len(TEXTS)), TEXTS))
DUPLICATE_AND_NULL_ID_ROWS = [ROWS[0], (ROWS[1][0], ""), (None, "nameless")]
FRAGMENTS = [*"ab'sé日1.,- \n\t  \x85\x1c", "  ", "<|endoftext|>", "'ll", "🙂"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(Path(path).read_text())


def bytes_to_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_normalizing_tokenizer_encodes_full_texts():
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text()
    ids, offsets = Encoder(tokenizer_json).encode(pa.array(["", "Two  WORDS"]))
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  WORDS", add_special_tokens=False)
        .ids
    )
    assert (ids.tolist(), offsets.tolist()) == (expected, [0, 0, len(expected)])


def packed_lengths(lengths, last=False, **config_kwargs):
    pieces = [
        Piece(n, 0, length, bytes(4 * length)) for n, length in enumerate(lengths)
    ]
    windows = pack_best_fit(
        pieces, PackingConfig(length=10, open_windows=2, **config_kwargs), last
    )
    return [
        ([piece.length for piece in window.pieces], window.closed) for window in windows
    ]


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    windows = packed_lengths([5, 7, 2, 6], max_padding=9)
    assert windows == [([7, 2], True), ([6], False), ([5], False)]


def test_window_exceeding_max_padding_is_filled_before_closing():
    assert packed_lengths([6, 7, 8], max_padding=2) == [
        ([7, 3], True),
        ([6], False),
        ([5], False),
    ]


def test_final_pass_merges_open_windows():
    assert packed_lengths([6, 7], last=True, max_padding=0) == [
        ([7, 3], True),
        ([3], True),
    ]


PACKING_CONFIGS = {
    "usual": PackingConfig(),
    "several_merges": PackingConfig(
        length=256, open_windows=4, max_padding=3, merge_fan_in=2, pad_id=9
    ),
}


@pytest.fixture(scope="module")
def sequences(spark, path):
    docs_df = documents(spark, ROWS + DUPLICATE_AND_NULL_ID_ROWS)
    repartitioned_df = documents(spark, ROWS).repartition(8)
    return run_concurrently(
        usual=lambda: collect_rows(pack_documents(docs_df, path)),
        several_merges=lambda: collect_rows(
            pack_documents(repartitioned_df, path, PACKING_CONFIGS["several_merges"])
        ),
        short=lambda: collect_rows(pack_documents(documents(spark, ["a b c"]), path)),
        empty=lambda: collect_rows(pack_documents(documents(spark, []), path)),
    )


@pytest.mark.parametrize("name", PACKING_CONFIGS)
def test_tokens_are_packed_exactly_once_within_padding_limit(sequences, ids_of, name):
    config, chunks = PACKING_CONFIGS[name], []
    for sequence in sequences[name]:
        ids, offset = bytes_to_ids(sequence["ids"]), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset < (offset := offset + piece["length"])
            chunks.append(
                (piece["doc_id"], piece["start"], ids[piece["offset"] : offset])
            )
        assert offset == sequence["n_tokens"]
        padding = 0 if offset.bit_count() == 1 else config.length - offset
        assert ids[offset:] == [config.pad_id] * padding and len(ids) <= config.length

    ids_by_doc = {}
    for doc_id, start, ids in sorted(chunks):
        assert start == len(ids_by_doc.setdefault(doc_id, []))
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {doc_id: [*ids_of(text), 1] for doc_id, text in ROWS}
    lengths = {
        sequence["sequence_id"]: sequence["n_tokens"] for sequence in sequences[name]
    }
    assert len(lengths) == len(sequences[name])
    assert sorted(lengths.values())[1] >= config.length - config.max_padding


def test_power_of_two_length_is_unpadded_and_empty_input_returns_no_sequences(
    sequences, ids_of
):
    assert [bytes_to_ids(sequence["ids"]) for sequence in sequences["short"]] == [
        [*ids_of("a b c"), 1]
    ]
    assert sequences["empty"] == []


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_into_consecutive_bits(bits):
    for count in (0, 1, 8, 37):
        ids = [2**bits - 1, *(Random(n).getrandbits(bits) for n in range(count))][
            :count
        ]
        expected_int = sum(value << bits * index for index, value in enumerate(ids))
        packed = pack_bits(np.array(ids, np.uint32), bits)
        assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_shard_reader_supports_random_access_and_detects_corruption():
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=7, block_ids=10)
    for doc_id, ids in zip(
        [3, 5, 9], np.split(np.arange(47, dtype=np.uint32), [4, 40])
    ):
        writer.add(doc_id, ids)
    writer.finish()
    shard = stream.getvalue().to_pybytes()

    reader = ShardReader(pa.BufferReader(shard))
    for start in range(48):
        assert reader.ids(start, stop := min(start + 13, 47)).tolist() == list(
            range(start, stop)
        )
    assert reader.document(9).tolist() == list(range(40, 47))
    with pytest.raises(KeyError):
        reader.document(4)

    # Deliberately corrupt the shard in two ways: overwrite the first byte, and truncate the end.
    corrupt_reader = ShardReader(pa.BufferReader(b"\xff" + shard[1:]))
    assert corrupt_reader.ids(10, 12).tolist() == [10, 11]
    with pytest.raises(CorruptShardError):
        corrupt_reader.document(3)
    with pytest.raises(CorruptShardError):
        ShardReader(pa.BufferReader(shard[:-1]))


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, path, ids_of, many_slices):
    corpus_dir = str(tmp_path / "a corpus")
    docs_df = documents(spark, ROWS + DUPLICATE_AND_NULL_ID_ROWS)
    write_token_files(docs_df, corpus_dir, path, end_id=2, shard_ids=3_000)
    shards = collect_rows(read_manifest(spark, corpus_dir))
    with pa.OSFile(f"{corpus_dir}/{shards[0]['shard']}") as file:
        assert len(shards) > 8 and ShardReader(file).bits == 16
    Path(corpus_dir, "shards", "left-by-a-lost-task.bits").write_bytes(b"half")

    expected, start = [], 0
    for doc_id, text in sorted(ROWS):
        ids = [*ids_of(text), 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    stored_rows = [
        tuple(row.values()) for row in collect_rows(read_token_files(spark, corpus_dir))
    ]
    assert sorted((*row[:3], bytes_to_ids(row[3])) for row in stored_rows) == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, corpus_dir, path, end_id=2)


def test_empty_corpus_round_trips(spark, tmp_path, path):
    write_token_files(documents(spark, []), str(tmp_path), path, end_id=2)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
