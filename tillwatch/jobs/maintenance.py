"""Store maintenance jobs: health checks, repair, purging, archiving and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import is_in, like_any, quoted
from tillwatch.functions.times import timestamp_literal, utc_now
from tillwatch.jobs.corrections import delete_sales
from tillwatch.operators import marks
from tillwatch.reports import integrity, lookups
from tillwatch.runtime.scratch import materialize
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.schema import Table
from tillwatch.sources.store import Store
from tillwatch.tables import (
    ALL_FINDINGS,
    CORE_TABLES,
    FINDINGS,
    PRICING_RULES,
    SALES,
    STORE_TABLES,
    SUMMARIES,
)
from tillwatch.vocabulary import CLOSED_STATUSES

RETENTION_DAYS = 90


def check_health(spark: SparkSession, store_dir: str, run_at: datetime) -> DataFrame:
    """Count the store's rows, backlogs and integrity violations without modifying it.

    Raises ``MissingTable`` or ``MissingColumns`` if a core table is missing or lacks
    columns from its declared schema.
    """
    store = Store(spark, store_dir)
    run_in_parallel(spark, *(partial(store.verify, table) for table in CORE_TABLES))
    tables = {table.name: store.read(table) for table in CORE_TABLES}
    sales = tables.pop(SALES.name)
    findings = tables.pop(FINDINGS.name)
    report = lookups.get_row_counts(tables, "check_name")
    for counts in (
        integrity.compute_sale_counts(sales, tables[PRICING_RULES.name], run_at),
        integrity.compute_finding_counts(sales, findings, store.read(ALL_FINDINGS)),
    ):
        report = report.unionByName(counts.unpivot([], counts.columns, *report.columns))
    return report


def repair_marks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Reconcile processed sales' leakage flags with their findings and return the updated sales."""
    with Store(spark, store_dir) as store:
        all_findings = store.read(ALL_FINDINGS)
        repaired = materialize(marks.repaired_marks(store.read(SALES), all_findings))
        store.upsert(SALES, repaired)
    return repaired


def purge_sales(
    spark: SparkSession, store_dir: str, id_patterns: Sequence[str]
) -> DataFrame:
    """Delete the sales whose id matches a LIKE pattern, along with their findings.

    The delete cascades to archived findings, messages and queued requests. All tables change in one
    commit, after verifying that no matching sales or findings remain. Returns the deleted records.
    """
    with Store(spark, store_dir) as store:
        deleted = lookups.find_records_by_id_pattern(
            store.read(SALES), store.read(ALL_FINDINGS), id_patterns
        )
        delete_sales(store, partial(like_any, patterns=id_patterns))
        remaining = lookups.find_records_by_id_pattern(
            store.read(SALES), store.read(ALL_FINDINGS), id_patterns
        )
        if count := remaining.count():
            raise RuntimeError(f"{count} matching records would remain")
    return deleted.select("table_name", "record_id", "transaction_id")


def archive_old_records(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive and return the closed findings and the summaries older than the retention period.

    Open findings are never archived. Rows are archived and deleted in the same commit.
    """
    cutoff = timestamp_literal(run_at - timedelta(days=retention_days))

    def archive_rows(
        table: Table, predicate: str, date_column: str, amount_column: str
    ) -> DataFrame:
        expired = store.read(table).filter(predicate)
        # A backfill can recreate archived days, so upsert summaries to replace the older version.
        write_archive = store.upsert if table is SUMMARIES else store.append
        archived, _ = run_in_parallel(
            spark,
            lambda: write_archive(table.archive, expired),
            lambda: store.remove(table, predicate),
        )
        return archived.selectExpr(
            f"{quoted(table.name)} AS table_name",
            "id",
            f"CAST({date_column} AS date) AS record_date",
            f"{amount_column} AS amount",
        )

    finding_predicate = f"{is_in('status', CLOSED_STATUSES)} AND created_at < {cutoff}"
    summary_predicate = f"report_date < CAST({cutoff} AS date)"
    with Store(spark, store_dir) as store:
        findings, summaries = run_in_parallel(
            spark,
            partial(
                archive_rows,
                FINDINGS,
                finding_predicate,
                "created_at",
                "leakage_amount",
            ),
            partial(
                archive_rows,
                SUMMARIES,
                summary_predicate,
                "report_date",
                "total_leakage_amount",
            ),
        )
    return findings.unionByName(summaries)


def compact_store(spark: SparkSession, store_dir: str, min_folders: int = 2) -> None:
    """Compact each date partition or unpartitioned table spanning at least ``min_folders`` folders.

    Small files are merged without changing any rows, and a stream can keep appending concurrently.
    """
    for table in STORE_TABLES:
        with Store(spark, store_dir) as store:
            if store.has(table):
                store.compact(table, min_folders)


def list_unused_folders(
    spark: SparkSession, store_dir: str, keep_hours: int = 48
) -> list[str]:
    """List the folders that no table has referenced for ``keep_hours`` and are safe to delete.

    Row changes and interrupted jobs leave these behind. The library never deletes files from a
    store, so purged rows stay on disk until the storage owner removes these folders.
    """
    return Store(spark, store_dir).unused_folders(
        since=utc_now() - timedelta(hours=keep_hours)
    )
