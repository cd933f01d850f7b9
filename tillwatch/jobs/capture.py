"""Jobs that ingest sales into the store from raw posts or exported files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import ingest
from tillwatch.operators.constraints import split_valid_and_rejected
from tillwatch.operators.keys import first_per_key, unseen
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.operators.skew import ensure_min_partitions
from tillwatch.runtime.scratch import staged
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.exports import LINE_ORDER_COLUMNS, read_export
from tillwatch.sources.folders import read_table
from tillwatch.sources.store import Store
from tillwatch.tables import (
    POSTS,
    REJECTED_LINES,
    REJECTED_POSTS,
    SALES,
    VALIDATION_REQUESTS,
)


def capture_sales(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Ingest new sales from the input posts, queue them for validation and return them."""
    with Store(spark, store_dir) as store:
        return capture_and_request(store, read_table(spark, input_dir, POSTS))


def screen_posts(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Quarantine the posts that ``capture`` would reject, without storing any sales.

    Returns each newly quarantined payload or malformed body with its ``violations``.
    """
    posts = read_table(spark, input_dir, POSTS)
    _, rejected = split_valid_and_rejected(
        ingest.parse_posts(ensure_min_partitions(posts))
    )
    with Store(spark, store_dir) as store, staged(rejected) as payloads:
        quarantined = _quarantine_posts(store, posts, payloads)
    return quarantined.selectExpr("post_id", "inline(rejections)")


def insert_exported_sales(
    spark: SparkSession, export_dir: str, store_dir: str, run_at: datetime
) -> DataFrame:
    """Insert and return the sales with new ids from a directory of JSON Lines files.

    Duplicate ids keep the first valid line. Malformed or invalid lines are quarantined.
    """
    lines = read_export(spark, export_dir, run_at)
    with Store(spark, store_dir) as store, staged(lines) as validated:
        store.create(SALES)
        valid, rejected = split_valid_and_rejected(validated)
        deduplicated = first_per_key(
            valid, SALES.key, LINE_ORDER_COLUMNS, keep=SALES.columns
        )
        inserted, _ = run_in_parallel(
            spark,
            lambda: store.append_new(SALES, deduplicated),
            lambda: store.append_new(
                REJECTED_LINES, rejected[REJECTED_LINES.columns].distinct()
            ),
        )
    return inserted


def capture_and_request(store: Store, posts: DataFrame) -> DataFrame:
    """Store the new sales as pending, with one validation request each, and return them."""
    inserted = capture(store, posts)
    store.append(VALIDATION_REQUESTS, ingest.build_validation_requests(inserted))
    return inserted


def capture(
    store: Store, posts: DataFrame, mark: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Insert the first valid payload per new id, quarantine rejects and return the new sales.

    ``mark`` optionally transforms the new sales before the insert, which avoids a second write.
    """
    with staged(ingest.parse_posts(ensure_min_partitions(posts))) as payloads:
        candidate_duplicates, _ = split_by_bloom_filter(
            store.read(SALES), payloads.select("id")
        )
        new_sales = unseen(
            ingest.deduplicate_payloads(payloads), candidate_duplicates, SALES.key
        )
        inserted, _ = run_in_parallel(
            store.spark,
            lambda: store.append(SALES, mark(new_sales) if mark else new_sales),
            lambda: _quarantine_posts(store, posts, payloads),
        )
    return inserted


def _quarantine_posts(store: Store, posts: DataFrame, payloads: DataFrame) -> DataFrame:
    return store.append_new(REJECTED_POSTS, ingest.get_rejected_posts(posts, payloads))
