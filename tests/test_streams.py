"""Multi-batch streaming tests covering restarts, replays, late data and rule changes."""

import time
from datetime import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    NOW,
    YESTERDAY,
    make_discount_request,
    collect_sorted,
    payload,
    make_post,
    make_sale,
    create_store,
    stored,
    make_validation_request,
    write_tables,
)
from tests.shop import STORED_TABLES
from tillwatch import tables
from tillwatch.operators.marks import collect_all_findings
from tillwatch.sources.folders import read_tables, stream_table
from tillwatch.sources.store import Store
from tillwatch.streaming import audits, chain, totals
from tillwatch.tables import ALERT_OUTBOX, DISCOUNT_REQUESTS, FINDINGS, POSTS, SALES

LONG_AGO = datetime(2020, 1, 1)
ZERO_COMMISSION = {"commission": 0, "net_to_seller": 100}


@pytest.fixture
def store_dir(spark, tmp_path):
    sales = [make_sale("clean"), make_sale("unpaid", commission="0")]
    initial_tables = {
        **STORED_TABLES,
        SALES: sales,
        FINDINGS: [],
        tables.VALIDATION_REQUESTS: [],
    }
    return create_store(spark, tmp_path, initial_tables)


@pytest.fixture
def play(spark, tmp_path, store_dir, monkeypatch):
    """Run two micro-batches, failing the first before its store commit and the second just after.

    In both cases Spark has not yet checkpointed the batch as complete, so it replays it on restart.
    """
    original_commit = Store.commit

    def fail_before_commit(store):
        raise RuntimeError("stopped")

    def fail_after_commit(store):
        original_commit(store)
        raise RuntimeError("stopped")

    def run_batches(start_stream, table, *batches):
        for rows, failing_commit in zip(
            batches, [fail_before_commit, fail_after_commit], strict=True
        ):
            input_dir = write_tables(tmp_path / "input", {table: rows})
            with monkeypatch.context() as patch:
                patch.setattr(Store, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_stream(spark, input_dir, store_dir).awaitTermination()
            start_stream(spark, input_dir, store_dir).awaitTermination()
        return partial(stored, spark, store_dir)

    return run_batches


def test_capture_deduplicates_by_id_and_accepts_late_data(play):
    first_batch = [
        make_post(1, payload("a", buyer_id="first")),
        make_post(2, "junk"),
        make_post(3, payload("clean")),
    ]
    second_batch = [
        *first_batch,
        make_post(4, payload("a"), at=NOW),
        make_post(5, payload("late"), at=LONG_AGO),
    ]
    read_rows = play(audits.start_capture, POSTS, first_batch, second_batch)
    assert read_rows(SALES, "id", "buyer_id", "created_at") == [
        ("a", "first", YESTERDAY),
        ("clean", "bob", YESTERDAY),
        ("late", "bob", LONG_AGO),
        ("unpaid", "bob", YESTERDAY),
    ]
    assert read_rows(tables.VALIDATION_REQUESTS, "transaction_id") == [
        ("a",),
        ("late",),
    ]
    assert read_rows(tables.REJECTED_POSTS, "post_id") == [(2,)]


def test_live_audit_writes_findings_and_alerts_exactly_once(play):
    first_batch = [make_post(1, payload("a", discount_code="NOPE", **ZERO_COMMISSION))]
    second_batch = [
        *first_batch,
        make_post(2, payload("b", **ZERO_COMMISSION), at=LONG_AGO),
    ]
    read_rows = play(
        partial(audits.start_live_audit, run_at=NOW), POSTS, first_batch, second_batch
    )
    assert read_rows(FINDINGS, "transaction_id", "leakage_type") == [
        ("a", "invalid_code"),
        ("a", "missing_commission"),
        ("b", "missing_commission"),
    ]
    assert len(set(read_rows(FINDINGS, "id"))) == 3
    assert read_rows(ALERT_OUTBOX, "transaction_id") == [("a",), ("b",)]
    assert read_rows(SALES, "id", "leakage_amount", "processed_at") == [
        ("a", 15, NOW),
        ("b", 15, NOW),
        ("clean", 0, None),
        ("unpaid", 0, None),
    ]


def test_backlog_runs_as_one_batch_unless_batch_bytes_is_set(spark, tmp_path):
    for post_id, timestamp in enumerate([NOW, LONG_AGO]):
        post = make_post(post_id, payload(buyer_id=str(timestamp.year)), at=timestamp)
        input_dir = write_tables(tmp_path / "input", {POSTS: [post]})
        time.sleep(0.05)
    for batch_bytes, expected_buyer in [(None, "2020"), (1, "2025")]:
        store_dir = create_store(spark, tmp_path / expected_buyer, {SALES: []})
        audits.start_capture(
            spark, input_dir, store_dir, batch_bytes=batch_bytes
        ).awaitTermination()
        assert stored(spark, store_dir, SALES, "buyer_id") == [(expected_buyer,)]


def test_chained_audit_processes_post_exactly_once_across_restarts(
    spark, tmp_path, store_dir, monkeypatch
):
    post = make_post(
        1, payload("a", discount_code="TENOFF", commission=0, net_to_seller=90)
    )
    input_dir = write_tables(tmp_path / "input", {POSTS: [post, post]})
    read_rows = partial(stored, spark, store_dir)
    original_commit = Store.commit

    def run_stream(stop_after_commit):
        commit_counter = count(1)

        def commit_then_stop(store):
            original_commit(store)
            if next(commit_counter) == stop_after_commit:
                raise RuntimeError("stopped")

        monkeypatch.setattr(Store, "commit", commit_then_stop)
        chain.start_chained_audit(
            spark, input_dir, store_dir, run_at=NOW
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(stop_after_commit=2)
    assert ("a", None) in read_rows(SALES, "id", "processed_at")
    assert read_rows(tables.VALIDATION_REQUESTS, "transaction_id") == [("a",)]
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(stop_after_commit=3)
    run_stream(stop_after_commit=None)

    assert read_rows(SALES, "id", "processed_at") == [
        ("a", NOW),
        ("clean", None),
        ("unpaid", None),
    ]
    assert (
        read_rows(FINDINGS, "transaction_id")
        == read_rows(ALERT_OUTBOX, "transaction_id")
        == [("a",)]
    )
    assert read_rows(
        tables.DAILY_TOTALS, "total_transactions", "total_leakage_amount"
    ) == [(3, 13.5)]
    assert read_rows(tables.DISCOUNT_COUNTERS, "code", "total_uses") == [("TENOFF", 1)]
    assert read_rows(tables.VALIDATION_REQUESTS) == []


def test_revalidating_sale_does_not_duplicate_findings_or_alerts(play):
    first_batch = [
        make_validation_request(1, "unpaid"),
        make_validation_request(2, "nowhere"),
    ]
    second_batch = [
        *first_batch,
        make_validation_request(3, "unpaid"),
        make_validation_request(4, "clean"),
    ]
    read_rows = play(
        audits.start_commission_audit,
        tables.VALIDATION_REQUESTS,
        first_batch,
        second_batch,
    )
    assert read_rows(FINDINGS, "transaction_id") == [("unpaid",)]
    assert read_rows(ALERT_OUTBOX, "transaction_id") == [("unpaid",)]
    assert read_rows(SALES, "has_leakage", "processed_at IS NULL") == [
        (False, False),
        (True, False),
    ]
    assert read_rows(tables.VALIDATION_REQUESTS.quarantine, "request_id") == [(2,)]


def test_discount_audit_deduplicates_by_request_id(play):
    first_batch = [
        make_discount_request(1, discount_code="NOPE"),
        make_discount_request(2, "junk"),
    ]
    second_batch = [
        *first_batch,
        make_discount_request(3, discount_code="NOPE", at=LONG_AGO),
        make_discount_request(4),
    ]
    read_rows = play(
        audits.start_discount_audit, DISCOUNT_REQUESTS, first_batch, second_batch
    )
    assert read_rows(tables.DISCOUNT_ISSUES, "request_id", "leakage_type") == [
        (1, "invalid_code"),
        (3, "invalid_code"),
    ]
    assert read_rows(DISCOUNT_REQUESTS.quarantine, "request_id") == [(2,)]


def test_late_sale_updates_daily_totals(play):
    first_batch = [
        make_sale("a", created_at=LONG_AGO),
        make_sale("b", created_at=NOW),
        make_sale("c", created_at=None),
    ]
    second_batch = [
        make_sale("d", created_at=LONG_AGO, has_leakage=True, leakage_amount="5")
    ]
    read_rows = play(totals.start_daily_totals, SALES, first_batch, second_batch)
    assert read_rows(tables.DAILY_TOTALS) == [
        (LONG_AGO.date(), 2, 1, 50, 5),
        (NOW.date(), 1, 0, 0, 0),
    ]


def test_usage_counters_persist_across_restarts(play):
    first_batch = [
        make_sale(f"a{n}", discount_code="TEST1", created_at=NOW) for n in range(90)
    ]
    second_batch = [
        make_sale(f"b{n}", discount_code="TEST1", created_at=None) for n in range(3)
    ]
    read_rows = play(
        totals.start_discount_usage,
        SALES,
        first_batch,
        [*second_batch, make_sale(discount_code="NOPE")],
    )
    assert read_rows(tables.DISCOUNT_COUNTERS) == [("TEST1", 93, 102, 100, 2, NOW)]


def test_collect_all_findings_supports_streaming_dataframes(spark, tmp_path, store_dir):
    input_dir = write_tables(
        tmp_path / "input", {SALES: [make_sale(commission="0", discount_code="NOPE")]}
    )
    rule_dfs = read_tables(
        spark, store_dir, tables.PRICING_RULES, tables.DISCOUNT_RULES
    )
    findings_df = collect_all_findings(
        stream_table(spark, input_dir, SALES), *rule_dfs, NOW
    )
    writer = findings_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    leakage_types = collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), "leakage_type"
    )
    assert leakage_types == [("invalid_code",), ("missing_commission",)]
