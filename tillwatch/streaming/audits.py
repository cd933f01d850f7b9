"""Streaming queries that capture and audit sales as transaction posts and requests arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import utc_now
from tillwatch.jobs import audits, capture
from tillwatch.operators import discounts, ingest
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.scratch import staged
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.folders import stream_table
from tillwatch.sources.store import Store
from tillwatch.streaming.sink import write_stream_to_store
from tillwatch.tables import (
    DISCOUNT_ISSUES,
    DISCOUNT_REQUESTS,
    DISCOUNT_RULES,
    POSTS,
    VALIDATION_REQUESTS,
)


def start_capture(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Store valid sales from incoming posts, deduplicated by ID, and enqueue them for audit.

    ``batch_bytes`` splits a backlog into micro-batches. If posts with the same sale ID fall into
    different batches, the one in the older file is kept rather than the one received first.
    """
    posts = stream_table(spark, input_dir, POSTS, batch_bytes)
    return write_stream_to_store(
        posts, store_dir, "capture", capture.capture_and_request, interval
    )


def start_live_audit(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    run_at: datetime | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Capture each posted sale, run both audits, record the result on it and raise any alerts.

    Each micro-batch uses the current time, unless ``run_at`` sets a fixed timestamp for all.
    See ``start_capture`` for ``batch_bytes``.
    """

    def audit_batch(store: Store, posts: DataFrame) -> None:
        audits.capture_and_audit(store, posts, run_at or utc_now(), policy)

    posts = stream_table(spark, input_dir, POSTS, batch_bytes)
    return write_stream_to_store(posts, store_dir, "live_audit", audit_batch, interval)


def start_commission_audit(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    run_at: datetime | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Audit the commission of each stored sale as its validation request arrives.

    Each micro-batch uses the current time, unless ``run_at`` sets a fixed timestamp for all.
    """

    def audit_batch(store: Store, requests: DataFrame) -> None:
        audits.process_validation_requests(store, requests, run_at or utc_now(), policy)

    requests = stream_table(spark, input_dir, VALIDATION_REQUESTS)
    return write_stream_to_store(
        requests, store_dir, "commission_audit", audit_batch, interval
    )


def start_discount_audit(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Audit each discount request as it arrives and append its issues to ``discount_issues``."""

    def record_issues(store: Store, parsed: DataFrame) -> None:
        discount_uses = ingest.get_requested_uses(parsed)
        findings = discounts.discount_findings(
            discount_uses, store.read(DISCOUNT_RULES), policy
        )
        with staged(findings.selectExpr(*DISCOUNT_ISSUES.columns)) as issues:
            store.append_new(DISCOUNT_ISSUES, issues)

    def audit_batch(store: Store, requests: DataFrame) -> None:
        with staged(ingest.parse_discount_requests(requests)) as parsed:
            run_in_parallel(
                store.spark,
                lambda: record_issues(store, parsed),
                lambda: audits.quarantine_requests(store, parsed),
            )

    requests = stream_table(spark, input_dir, DISCOUNT_REQUESTS)
    return write_stream_to_store(
        requests, store_dir, "discount_audit", audit_batch, interval
    )
