"""Jobs that build daily summaries and their report messages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import assign
from tillwatch.functions.times import DateRange, format_long_date, timestamp_literal
from tillwatch.operators import messages, summaries
from tillwatch.operators.keys import highest_id, assign_missing_ids
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.scratch import staged
from tillwatch.sources.store import Store
from tillwatch.tables import ALL_FINDINGS, REPORT_OUTBOX, SALES, SUMMARIES


def report_yesterday(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarise the day before the run, queue its report and return the summary."""
    with Store(spark, store_dir) as store:
        rebuilt = rebuild_summaries(store, run_at, DateRange.before(run_at))
        store.upsert(REPORT_OUTBOX, messages.reports(rebuilt, policy.dashboard_url))
    return assign(rebuilt, display_date=format_long_date("report_date"))


def backfill_summaries(
    spark: SparkSession, store_dir: str, run_at: datetime, since: datetime | None = None
) -> DataFrame:
    """Rebuild the summary for every day in the data's date range to pick up late-arriving rows.

    With ``since``, earlier days are not read. Returns the full summary table, with ``recomputed``
    set to true for the rebuilt days.
    """
    with Store(spark, store_dir) as store:
        rebuilt = rebuild_summaries(store, run_at, since and DateRange.since(since))
    rebuilt_dates = rebuilt.selectExpr("report_date", "true AS recomputed")
    return (
        store.read(SUMMARIES)
        .join(rebuilt_dates, "report_date", "left")
        .fillna({"recomputed": False})
    )


def remove_summary(spark: SparkSession, store_dir: str, report_date: date) -> DataFrame:
    """Delete the summary for ``report_date`` if it exists, and return the remaining summaries."""
    with Store(spark, store_dir) as store:
        store.remove(SUMMARIES, f"report_date = DATE '{report_date}'")
    return store.read(SUMMARIES)


def rebuild_summaries(
    store: Store, run_at: datetime, date_range: DateRange | None = None
) -> DataFrame:
    """Upsert and return a summary for each day in ``date_range``.

    If the range is omitted or open-ended, its bounds come from the matching sales and findings.
    """
    daily_summaries = summaries.build_daily_summaries(
        store.read(SALES, date_range), store.read(ALL_FINDINGS, date_range)
    )
    if date_range and date_range.last:
        gap_filled = summaries.fill_missing_days(
            daily_summaries, summaries.build_calendar(store.spark, date_range)
        )
        return upsert_summaries(store, gap_filled, run_at)
    with staged(daily_summaries) as staged_summaries:
        gap_filled = summaries.fill_missing_days(
            staged_summaries, summaries.build_date_range(staged_summaries)
        )
        return upsert_summaries(store, gap_filled, run_at)


def upsert_summaries(
    store: Store, daily_summaries: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert the summaries by ``report_date``, preserving existing ids, and return them."""
    existing_ids = store.read(SUMMARIES).select("report_date", "id")
    timestamped = assign(
        daily_summaries.join(existing_ids, "report_date", "left"),
        created_at=timestamp_literal(run_at),
    )
    return store.upsert(
        SUMMARIES,
        assign_missing_ids(timestamped, highest_id(existing_ids), SUMMARIES.key),
    )
