"""Streaming jobs chained on one store: capture, both audits, daily totals and discount counters.

The capture stage commits each new sale as pending, along with a validation request. The audit stage
then dequeues the requests in a separate commit. Each stage updates the totals in the same commit as
the sales, so a failure before, between or after the stages neither loses nor duplicates data.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.expressions import columns
from tillwatch.functions.times import utc_now
from tillwatch.jobs.audits import audit_sales
from tillwatch.jobs.capture import capture_and_request
from tillwatch.operators import code_usage, commission, ingest, summaries
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.folders import stream_table
from tillwatch.sources.store import Store
from tillwatch.streaming.sink import write_stream_to_store
from tillwatch.tables import (
    DISCOUNT_COUNTERS,
    DAILY_TOTALS,
    DISCOUNT_RULES,
    FINDINGS,
    POSTS,
    SALES,
    VALIDATION_REQUESTS,
)


def start_chained_audit(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    run_at: datetime | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Run each post through capture, both audits, alerting, daily totals and discount counters.

    Aggregates are rebuilt from the stored sales on every start to pick up changes from other jobs.
    Each micro-batch uses the current time, unless ``run_at`` sets a fixed timestamp for all.
    """

    def run_stages(store: Store, posts: DataFrame) -> None:
        existing_paths, backlog_paths = _get_sales_and_queue_paths(store)
        added = capture_and_request(store, posts)
        run_in_parallel(
            spark,
            partial(_increment_daily_totals, store, added),
            partial(_increment_discount_counters, store, added),
        )
        paths_after_capture = _get_sales_and_queue_paths(store)
        store.commit()
        only_new_queued = (
            not backlog_paths
            and _get_sales_and_queue_paths(store) == paths_after_capture
        )
        _audit_requested_sales(
            store,
            run_at or utc_now(),
            policy,
            existing_paths if only_new_queued else None,
        )

    posts = stream_table(spark, input_dir, POSTS)
    with Store(spark, store_dir) as store:
        store.create(SALES)
        store.create(FINDINGS)
        store.clear(DISCOUNT_COUNTERS)
        run_in_parallel(
            spark,
            partial(
                store.rewrite,
                DAILY_TOTALS,
                summaries.aggregate_daily_sales(store.read(SALES)),
            ),
            partial(_increment_discount_counters, store, store.read(SALES)),
        )
    return write_stream_to_store(
        posts, store_dir, "chained_audit", run_stages, interval
    )


def _get_sales_and_queue_paths(store: Store) -> tuple[list[str], list[str]]:
    """Return the data paths of both tables, which change whenever any job modifies their rows."""
    return store.folders(SALES), store.folders(VALIDATION_REQUESTS)


def _audit_requested_sales(
    store: Store,
    run_at: datetime,
    policy: AuditPolicy,
    excluded_paths: list[str] | None,
) -> None:
    """Audit the pending sales that have a queued request, and recompute their daily totals.

    Args:
        excluded_paths: the paths of all other sales, if the queue holds exactly the sales just
            captured. These paths are neither scanned nor rewritten.
    """

    def audit_pending(predicate: str | None = None) -> DataFrame:
        pending_sales = commission.pending(store.read(SALES))
        requested_sales = ingest.get_requested_sales(
            pending_sales, store.read(VALIDATION_REQUESTS)
        )
        return audit_sales(
            store, requested_sales, run_at, policy, predicate, found_at="sold_at"
        )

    if excluded_paths is None:
        audited_sales = audit_pending()
        dequeue_criteria = audited_sales.selectExpr("id AS transaction_id")
    else:
        with store.leaving_out(SALES, excluded_paths):
            audited_sales = audit_pending(predicate=commission.IS_PENDING)
        dequeue_criteria = "true"
    run_in_parallel(
        store.spark,
        partial(store.remove, VALIDATION_REQUESTS, dequeue_criteria),
        partial(_recompute_daily_totals, store, audited_sales),
    )


def _increment_daily_totals(store: Store, added: DataFrame) -> None:
    new_totals = summaries.aggregate_daily_sales(added)
    store.upsert(
        DAILY_TOTALS,
        summaries.add_previous_totals(new_totals, store.read(DAILY_TOTALS)),
    )


def _recompute_daily_totals(store: Store, changed: DataFrame) -> None:
    store.upsert(
        DAILY_TOTALS,
        summaries.aggregate_daily_sales(store.read_days_of(SALES, changed)),
    )


def _increment_discount_counters(store: Store, sales: DataFrame) -> None:
    new_counts = code_usage.count_uses(sales)
    previous_counts = (
        store.read(DISCOUNT_COUNTERS)
        .join(new_counts, "code", "left_semi")
        .select(*new_counts.columns)
    )
    agg_exprs = columns(new_uses="sum(new_uses)", last_used_at="max(last_used_at)")
    merged_counts = new_counts.union(previous_counts).groupBy("code").agg(*agg_exprs)
    store.upsert(
        DISCOUNT_COUNTERS,
        code_usage.counters(merged_counts, store.read(DISCOUNT_RULES)),
    )
