"""Read and write a tokenized corpus as a directory of bit-packed shards, on the executors.

Each task attempt writes uniquely named shards. Only shards listed in the manifest are read, and
Spark commits the manifest, so failed or retried tasks cannot corrupt the corpus.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.arrays import array_from_buffers, run_starts
from tillwatch.llm.frames import deduplicate_by_id
from tillwatch.llm.tasks import Batches, select_id_and_text, map_batches
from tillwatch.llm.token_shards import ShardReader, ShardWriter
from tillwatch.llm.tokenizing import ID_TYPE, load_encoder, tokenize_batches
from tillwatch.llm.workspace import workspace
from tillwatch.operators.ordering import running_sum
from tillwatch.runtime import files

TOKENS_PER_SHARD = 2**27

_TOKENS_PER_BATCH = 2**20
_SHARD_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them by ascending ``doc_id``.

    The folder must be new and on a file system accessible to both Spark and Arrow. A shard is
    closed after the document that brings it to ``shard_ids`` tokens, so documents are never split.

    Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped, and
    rows sharing one are deduplicated by keeping the maximum text. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    unique_docs = select_id_and_text(deduplicate_by_id(docs.select("doc_id", "text")))
    sorted_docs = unique_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id"
    )
    write_partition = partial(_write_shards, folder, definition, end_id, shard_ids)
    with workspace(spark) as ws:
        shards = ws.save(map_batches(sorted_docs, write_partition, _SHARD_SCHEMA))
        shard_offsets = running_sum(shards, [], ["first_doc_id"], "n_tokens", "stop")
        manifest = shard_offsets.selectExpr(*shards.columns, "stop - n_tokens AS start")
        manifest.hint("rebalance").write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's relative path, ``doc_id`` range, counts and corpus ``start`` offset."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder).select("shard", "start")
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    read_partition = partial(_read_shards, files.qualify_path(spark, folder))
    return map_batches(partitioned_by_shard, read_partition, _DOCUMENT_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Arrow needs an escaped URI and s3 instead of s3a."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://"), safe="/:@"))


def _write_shards(
    folder: str, definition: str, end_id: int, shard_ids: int, batches: Batches
) -> Batches:
    fs, root = _resolve_filesystem(folder)
    bits = max(load_encoder(definition).highest_id, end_id, 1).bit_length()
    documents = tokenize_batches(batches, definition, end_id)
    for first_doc in documents:
        fs.create_dir(f"{root}/shards")
        shard_path = f"shards/{first_doc[0]:020d}-{uuid4().hex}.bits"
        with fs.open_output_stream(f"{root}/{shard_path}", buffer_size=2**20) as stream:
            writer = ShardWriter(stream, bits)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                if writer.starts[-1] >= shard_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "shard": [shard_path],
                "first_doc_id": [writer.doc_ids[0]],
                "last_doc_id": [writer.doc_ids[-1]],
                "n_docs": [len(writer.doc_ids)],
                "n_tokens": [writer.starts[-1]],
            }
        )


def _read_shards(folder: str, batches: Batches) -> Batches:
    fs, root = _resolve_filesystem(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{shard['shard']}") as file:
            reader = ShardReader(file)
            batch_starts = run_starts(reader.starts[:-1] // _TOKENS_PER_BATCH)
            for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.starts[start : stop + 1]
                ids = reader.ids(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": array_from_buffers(
                            ids, (offsets - offsets[0]) * ID_TYPE.itemsize, pa.binary()
                        ),
                    }
                )
