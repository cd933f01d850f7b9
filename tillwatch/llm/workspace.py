"""Intermediate operator tables, checkpointed to shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime.scratch import new_scratch_path, passing_folder

NARROW_ROWS_PER_TASK = 500_000

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Workspace:
    """A temporary directory for tables that are needed only while an operator runs."""

    folder: str

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and truncate its lineage."""
        return _checkpoint_to_parquet(df, f"{self.folder}/{uuid4().hex}")

    def save_narrow(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Save a narrow DataFrame, coalescing based on ``max_rows`` to limit tasks and files."""
        return self.save(df.coalesce(1 + max_rows // NARROW_ROWS_PER_TASK))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new workspace that is deleted on exit. Use ``keep`` for results that outlive it."""
    with passing_folder(spark, "work") as temp_dir:
        yield Workspace(temp_dir)


def keep(df: DataFrame) -> DataFrame:
    """Checkpoint a result outside the workspace so the returned DataFrame stays readable."""
    return _checkpoint_to_parquet(df, new_scratch_path(df.sparkSession, "result"))


def _checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_file_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup to free disk space, as the files are not reused after a write."""
    if spark.conf.get(_DROP_SHUFFLE_FILES) == "true":
        yield
        return
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, "false")
