"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.runtime import files
from tillwatch.runtime.scratch import new_scratch_path

CHUNK_BYTES = 2 * 1024**2

# Per-row overhead, so that empty texts also count towards the chunk size.
_ROW_BYTES = 256

# Spark strings can contain invalid UTF-8, which Arrow does not allow.
_TEXT_SQL = "make_valid_utf8(CAST(text AS string))"

Batches = Iterator[pa.RecordBatch]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, whole texts) chunks of about ``chunk_bytes``. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + chunk_bytes, "right")),
        )
        # Concatenating copies the slice, so its buffers start at offset 0 and hold no other rows.
        chunk = pa.concat_arrays([texts[start:stop]])
        yield slice(start, stop), chunk.cast(pa.string()).fill_null("")
        start = stop


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap an array-to-array function as an Arrow UDF and ship this library to the executors."""
    _ship_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies ``func`` to the ``text`` column one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return make_arrow_udf(spark, apply_in_chunks, return_type)(F.expr(_TEXT_SQL))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library and apply ``mapInArrow``, releasing unused Arrow memory after each task."""
    _ship_library(df.sparkSession)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a valid UTF-8 string, as the tasks expect."""
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", f"{_TEXT_SQL} AS text")


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so executors can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.write(source, source.relative_to(package_dir.parent))
    path = files.qualify_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
