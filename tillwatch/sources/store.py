"""The audit store: plain Parquet with commit markers. Large tables are partitioned by date.

A job writes its new rows and rewritten partitions to its own directories (copy-on-write), then
commits by writing a marker that lists the current directories. Uncommitted writes are invisible to
other readers, so a failed job has no effect and can be rerun. Reads are plain scans of the
requested partitions. Rows are never overwritten or deleted in place, so Spark can always recompute
a lost partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import assign
from tillwatch.functions.times import DateRange
from tillwatch.operators.keys import matching, exclude_matching, unseen
from tillwatch.runtime import files
from tillwatch.schema import Table
from tillwatch.sources.markers import Marker, folders_in_use, last_marker, write_marker

_PARTITION_COLUMN = "created_on"

# IDs make up most of a table's bytes, and Spark's default Snappy codec compresses them poorly.
_COMPRESSION = "zstd"

# An empty write produces a single footer-only Parquet file, which is well below this size.
_FOOTER_BYTES = 16 * 1024


class MissingTable(LookupError):
    """Raised when a required table is not in the store."""


class MissingColumns(LookupError):
    """Raised when a table's files are missing columns declared in its schema."""


class StagedWrite(NamedTuple):
    """Rows written to directories that have not yet been added to their table."""

    folders: list[str]
    rows: DataFrame


class Store:
    """A snapshot of the store, plus the uncommitted writes made through this instance.

    As a context manager, it commits on exit unless the block raises. Threads may write concurrently
    as long as they write to different tables. ``counters`` are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._scans: dict[str, tuple[list[str], DataFrame]] = {}
        self.refresh()

    def __enter__(self) -> Store:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.commit()

    def refresh(self) -> None:
        """Discard uncommitted writes and load the latest snapshot."""
        self._opened = last_marker(self.spark, self.root)
        self._tables, self.counters = dict(self._opened.tables), dict(
            self._opened.counters
        )

    def commit(self) -> None:
        """Atomically publish all pending writes. Empty writes have no effect."""
        if (new_marker := Marker(self._tables, self.counters)) != self._opened:
            write_marker(self.spark, self.root, self._opened, new_marker)
        self.refresh()

    def has(self, table: Table) -> bool:
        """Return whether the table has been created or written to."""
        return table.name in self._tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's data paths."""
        if not self.has(table) and not table.starts_empty:
            raise MissingTable(f"the store at {self.root} has no table {table.name}")
        archive_paths = self.folders(table.archive) if table.includes_archive else []
        return self._tables.get(table.name, []) + archive_paths

    def verify(self, table: Table) -> None:
        """Raise if a table's files lack declared columns, which would otherwise read as null."""
        for path in self.folders(table)[:1]:
            try:
                columns = self.spark.read.parquet(path).columns
            except AnalysisException as error:
                raise MissingTable(f"{table.name} at {path} cannot be read") from error
            if missing := [
                f.name for f in table.fields if not f.derived and f.name not in columns
            ]:
                raise MissingColumns(
                    f"{table.name} at {path} has no column {', '.join(missing)}"
                )

    def read(self, table: Table, date_range: DateRange | None = None) -> DataFrame:
        """Read a table, optionally filtered to a date range with partition pruning."""
        paths = self.folders(table)
        if date_range:
            scan_paths = [
                path
                for path in paths
                if not _parse_partition_value(path)
                or date_range.has(_parse_partition_value(path))
            ]
            return self._scan(table.stored_schema, scan_paths).filter(
                date_range.contain(table.dated_by)
            )
        cached_paths, df = self._scans.get(table.name, (None, None))
        if cached_paths != paths:
            df = self._scan(table.stored_schema, paths)
            self._scans[table.name] = paths, df
        return df

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows that jobs wrote to this store, excluding adopted external files."""
        managed_paths = [
            path for path in self.folders(table) if path.startswith(f"{self.root}/")
        ]
        return self._scan(table.stored_schema, managed_paths)

    def read_days_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read all rows of a dated table for the dates that occur in ``df``."""
        dates = _collect_partition_values(table, df)
        candidates = self._scan(table.stored_schema, self._holding(table, dates))
        return candidates.filter(
            f"{_partition_expr(table)} IN ({', '.join(map(repr, ['', *dates]))})"
        )

    @contextmanager
    def leaving_out(self, table: Table, paths: Collection[str]) -> Iterator[None]:
        """Temporarily exclude paths from reads and rewrites. Do not commit inside the block."""
        excluded_paths = sorted(set(paths) & set(self.folders(table)))
        self._swap(table, excluded_paths, [])
        try:
            yield
        finally:
            self._swap(table, [], excluded_paths)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table.name, [])

    def adopt(self, table: Table, paths: Sequence[str]) -> None:
        """Register existing Parquet files as a table's contents without copying or modifying them.

        If they are not partitioned by date, updates rewrite the whole table until it is compacted.
        """
        self._tables[table.name] = list(paths)

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        self._swap(table, self.folders(table), [])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return them as written.

        Concurrent appends to a table conflict, since neither job can see the other's keys.
        """
        staged = self.write(table, df)
        if staged.folders:
            self._swap(table, [], staged.folders)
            counter_key = f"appends to {table.name}"
            self.counters[counter_key] = self.counters.get(counter_key, 0) + 1
        return staged.rows

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Append and return the rows whose keys are not in the table. Input keys must be unique."""
        if self.folders(table):
            df = unseen(df, self.read(table), table.key)
        return self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows within their date partitions and return them. Input keys must be unique."""
        staged = self.write(table, df)
        self.put(table, staged)
        return staged.rows

    def write(
        self, table: Table, df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> StagedWrite:
        """Stage rows, the first step of ``upsert``. The staged rows also include ``extra_cols``."""
        return self._write(table, df, self._lies_by_day(table), extra_cols)

    def put(
        self, table: Table, staged: StagedWrite, replace_where: str | None = None
    ) -> None:
        """Merge staged rows into the table, the second step of ``upsert``.

        To avoid a join, pass a ``replace_where`` predicate matching exactly the rows to replace.
        """
        old_paths = self._holding(
            table, set(map(_parse_partition_value, staged.folders))
        )
        rewritten_paths = self._without(
            table, old_paths, replace_where or staged.rows.select(*table.key)
        )
        self._swap(table, old_paths, rewritten_paths + staged.folders)

    def remove(self, table: Table, criteria: str | DataFrame) -> None:
        """Delete rows that satisfy a SQL predicate, or match a DataFrame row on all its columns."""
        if self.folders(table):
            old_paths = self._holding(
                table,
                _collect_partition_values(table, matching(self.read(table), criteria)),
            )
            self._swap(table, old_paths, self._without(table, old_paths, criteria))

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._tables[table.name] = self._write(table, df, bool(table.dated_by)).folders

    def compact(self, table: Table, min_dirs: int = 2) -> None:
        """Compact each date partition that spans at least ``min_dirs`` directories.

        A table with no date column counts as one partition. Partitions modified by a concurrent
        job are skipped until the next compaction.
        """
        paths = self.folders(table)
        if table.dated_by and not self._lies_by_day(table):
            return self.rewrite(table, self.read(table))
        dates = {
            day
            for day, n in Counter(map(_parse_partition_value, paths)).items()
            if n >= min_dirs
        }
        if old_paths := self._holding(table, dates):
            new_paths = self.write(
                table, self._scan(table.stored_schema, old_paths).hint("rebalance")
            ).folders
            removed_paths = set(old_paths) - set(
                last_marker(self.spark, self.root).tables.get(table.name, ())
            )
            dates -= {
                _parse_partition_value(path)
                for path in removed_paths & set(self._opened.tables.get(table.name, ()))
            }
            self._swap(
                table,
                self._holding(table, dates),
                [p for p in new_paths if _parse_partition_value(p) in dates],
            )

    def unused_folders(self, since: datetime) -> list[str]:
        """List the directories last modified before ``since`` and unreferenced from then on."""
        referenced, unreferenced = folders_in_use(self.spark, self.root, since), []
        for path in files.matching(self.spark, f"{self.root}/[a-z]*/{'[0-9a-f]' * 32}"):
            unreferenced += set(self._day_folders(path) or [path]) - referenced
        return [
            path
            for path in unreferenced
            if files.get_modification_time(self.spark, path) < since
        ]

    def _lies_by_day(self, table: Table) -> bool:
        return all(map(_parse_partition_value, self.folders(table))) and bool(
            table.dated_by
        )

    def _holding(self, table: Table, dates: Collection[str | None]) -> list[str]:
        """Return the paths that may contain rows for the given dates."""
        if dates and not self._lies_by_day(table):
            return self.folders(table)
        return [
            path
            for path in self.folders(table)
            if _parse_partition_value(path) in dates
        ]

    def _without(
        self, table: Table, paths: list[str], criteria: str | DataFrame
    ) -> list[str]:
        if not paths:
            return []
        remaining = exclude_matching(self._scan(table.stored_schema, paths), criteria)
        return self.write(table, remaining).folders

    def _swap(self, table: Table, old_paths: list[str], new_paths: list[str]) -> None:
        if old_paths or new_paths:
            self._tables[table.name] = sorted(
                {*self.folders(table), *new_paths} - set(old_paths)
            )

    def _scan(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(
                f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0"
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partitioned: bool,
        extra_cols: Sequence[str] = (),
    ) -> StagedWrite:
        """Write rows to a new directory, which is deleted if the write is empty.

        Large date partitions are rebalanced into evenly sized files.
        """
        casts = (f"CAST({f.name} AS {f.stored_type}) AS {f.name}" for f in table.fields)
        df = df.selectExpr(*casts, *extra_cols)
        schema = ", ".join(
            [table.stored_schema, *(f"{c} {dict(df.dtypes)[c]}" for c in extra_cols)]
        )
        output_dir = f"{self.root}/{table.name}/{uuid4().hex}"
        if partitioned:
            rebalanced = assign(df, **{_PARTITION_COLUMN: _partition_expr(table)}).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced.write.parquet(
                output_dir, partitionBy=_PARTITION_COLUMN, compression=_COMPRESSION
            )
        else:
            df.write.parquet(output_dir, compression=_COMPRESSION)
        paths = self._day_folders(output_dir) if partitioned else [output_dir]
        written = self._scan(schema, paths)
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, output_dir)
        known_nonempty = (
            partitioned or fs.getContentSummary(hadoop_path).getLength() > _FOOTER_BYTES
        )
        if paths and (known_nonempty or not written.isEmpty()):
            return StagedWrite(paths, written)
        fs.delete(hadoop_path, True)
        return StagedWrite([], self._scan(schema, []))

    def _day_folders(self, path: str) -> list[str]:
        return files.matching(self.spark, f"{path}/{_PARTITION_COLUMN}=*")


def _partition_expr(table: Table) -> str:
    return (
        f"coalesce(CAST(CAST({table.dated_by or 'NULL'} AS date) AS string), 'unknown')"
    )


def _collect_partition_values(table: Table, df: DataFrame) -> set[str]:
    """Return the partition dates in ``df``, collecting only distinct values to the driver."""
    return {
        day for (day,) in df.selectExpr(_partition_expr(table)).distinct().collect()
    }


def _parse_partition_value(path: str) -> str | None:
    name = path.rpartition("/")[2]
    return (
        name.removeprefix(f"{_PARTITION_COLUMN}=")
        if name.startswith(f"{_PARTITION_COLUMN}=")
        else None
    )
