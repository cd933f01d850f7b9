"""Read tables from a data directory: either one ``<name>.parquet`` per table, or an audit store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import DateRange
from tillwatch.runtime import files
from tillwatch.runtime.scratch import new_scratch_path
from tillwatch.schema import Table
from tillwatch.sources.markers import is_store
from tillwatch.sources.store import Store


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered to a date range."""
    if is_store(spark, data_dir):
        return Store(spark, data_dir).read(table, date_range)
    df = _read_input(spark, data_dir, table)
    return df.filter(date_range.contain(table.dated_by)) if date_range else df


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables. Tables in a store are all read from the same snapshot."""
    if is_store(spark, data_dir):
        store = Store(spark, data_dir)
        return [store.read(table) for table in tables]
    return [_read_input(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later.

    All pending files form one micro-batch, however large, unless ``batch_bytes`` caps its size.
    Files are then split into batches in order of modification time.
    """
    if not files.exists(spark, table_path(data_dir, table)):
        raise FileNotFoundError(
            f"there is no table {table_path(data_dir, table)} to stream from"
        )
    reader = spark.readStream.schema(table.input_schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects the path of a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Create a scratch store from the given tables of a data directory and return its path.

    The files are referenced in place, so the cost is independent of data size, and jobs that run
    on the new store never modify the data directory. Each table's archive is included.
    """
    source = Store(spark, data_dir) if is_store(spark, data_dir) else None
    with Store(spark, new_scratch_path(spark, "store")) as store:
        for table in tables:
            if source:
                for source_table in (table, *filter(source.has, [table.archive])):
                    store.adopt(source_table, source.folders(source_table))
            else:
                store.adopt(
                    table, [files.qualify_path(spark, table_path(data_dir, table))]
                )
    return store.root


def _read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.input_schema).parquet(table_path(data_dir, table))
