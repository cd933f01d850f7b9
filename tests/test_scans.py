"""Tests that jobs avoid unnecessary full scans of the sales table. All data is synthetic."""

from itertools import count
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import (
    DAY,
    NOW,
    YESTERDAY,
    make_discount_request,
    make_discount_rule,
    make_finding,
    create_df,
    collect_sorted,
    payload,
    make_post,
    make_pricing_rule,
    make_sale,
    create_store,
    stored,
    make_validation_request,
    write_tables,
)
from tillwatch.jobs import audits
from tillwatch.plans.streams import stream_chained_audit_job
from tillwatch.sources.folders import create_scratch_store
from tillwatch.sources.store import Store
from tillwatch.streaming.chain import start_chained_audit
from tillwatch.tables import (
    ALERT_OUTBOX,
    DAILY_TOTALS,
    DISCOUNT_REQUESTS,
    DISCOUNT_RULES,
    FINDINGS,
    REJECTED_DISCOUNT_ISSUES,
    POSTS,
    PRICING_RULES,
    SALES,
    VALIDATION_REQUESTS,
)

LARGE_ROW_COUNT = 1_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
RULES = {PRICING_RULES: [make_pricing_rule()], DISCOUNT_RULES: [make_discount_rule()]}


@pytest.fixture
def large_passes(monkeypatch):
    """Record the shuffle partition count of each write with over LARGE_ROW_COUNT / 2 input rows."""
    original_write = DataFrameWriter.parquet
    partition_counts = []

    def record_and_write(writer, output_dir, **kwargs):
        paths = (unquote(urlparse(uri).path) for uri in writer._df.inputFiles())
        if sum(pq.read_metadata(path).num_rows for path in paths) > LARGE_ROW_COUNT / 2:
            partition_counts.append(
                int(writer._df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
            )
        original_write(writer, output_dir, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return partition_counts


def validate_both(spark, tmp_path, tables):
    input_dir = write_tables(tmp_path, {**RULES, FINDINGS: [], **tables})
    store_dir = create_scratch_store(spark, input_dir, SALES, FINDINGS, *RULES)
    return audits.validate_both(spark, input_dir, store_dir, NOW), store_dir


def test_validate_both_shares_one_lookup_scan_and_one_rewrite(
    spark, tmp_path, large_passes
):
    tables = {
        SALES: [make_sale(f"s{n}", commission="0") for n in range(LARGE_ROW_COUNT)],
        VALIDATION_REQUESTS: [make_validation_request(1, "s1")],
        DISCOUNT_REQUESTS: [
            make_discount_request(1, transaction_id="s2", discount_code="NOPE")
        ],
    }
    updated_df, store_dir = validate_both(spark, tmp_path, tables)
    updated_df.write.parquet(str(tmp_path / "result"))
    assert large_passes == [2 * int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))] * 2
    assert collect_sorted(updated_df) == [("s1", 1, True, 15), ("s2", 1, True, 0)]
    assert len(stored(spark, store_dir, SALES, "id")) == LARGE_ROW_COUNT


def test_validate_both_preserves_null_and_duplicate_ids_and_merges_updates(
    spark, tmp_path
):
    commission_sale_ids = ["both", "both", "flagged", "twice", "nowhere", None]
    discount_sale_ids = ["both", "coded", "coded", "twice", "nowhere", None]
    tables = {
        SALES: [
            make_sale(None),
            make_sale("both", commission="0"),
            make_sale("coded", commission="0", has_leakage=None, leakage_amount=None),
            make_sale("flagged", has_leakage=True, leakage_amount=None),
            *[make_sale("twice"), make_sale("untouched", has_leakage=None)] * 2,
        ],
        FINDINGS: [
            make_finding(1, transaction_id="both"),
            make_finding(2, transaction_id=None),
        ],
        VALIDATION_REQUESTS: [
            make_validation_request(*args) for args in enumerate(commission_sale_ids)
        ],
        DISCOUNT_REQUESTS: [
            make_discount_request(n, transaction_id=sale_id, discount_code="NOPE")
            for n, sale_id in enumerate(discount_sale_ids)
        ],
    }
    updated_df, store_dir = validate_both(spark, tmp_path, tables)
    assert collect_sorted(updated_df) == [
        ("both", 3, True, 20),
        ("coded", 1, True, 0),
        ("flagged", 0, True, 0),
        *[("twice", 1, True, 0)] * 2,
    ]
    assert stored(
        spark, store_dir, SALES, "id", "has_leakage", "expected_rate", "processed_at"
    ) == [
        (None, False, None, None),
        ("both", True, 15, NOW),
        ("coded", True, None, None),
        ("flagged", True, 15, NOW),
        *[("twice", True, 15, NOW)] * 2,
        *[("untouched", None, None, None)] * 2,
    ]
    assert stored(spark, store_dir, ALERT_OUTBOX, "transaction_id") == [("both",)]
    assert stored(spark, store_dir, VALIDATION_REQUESTS.quarantine, "request_id") == [
        (4,),
        (5,),
    ]
    assert stored(spark, store_dir, REJECTED_DISCOUNT_ISSUES, "transaction_id") == [
        ("nowhere",)
    ]


def test_validate_both_is_noop_without_requests(spark, tmp_path):
    tables = {
        SALES: [make_sale(commission="0")],
        VALIDATION_REQUESTS: [],
        DISCOUNT_REQUESTS: [],
    }
    updated_df, store_dir = validate_both(spark, tmp_path, tables)
    assert collect_sorted(updated_df) == []
    assert stored(spark, store_dir, SALES, "id", "has_leakage", "processed_at") == [
        ("s1", False, None)
    ]


def test_chained_audit_scans_existing_sales_only_for_counts_and_id_matching(
    spark, tmp_path, large_passes
):
    edge_cases = [
        make_sale(None),
        make_sale("s0"),
        make_sale("undated", created_at=None, discount_code="TENOFF"),
    ]
    unpaid_payload = payload(
        "new", discount_code="TENOFF", commission=0, net_to_seller=90
    )
    tables = {
        SALES: [
            *(make_sale(f"s{n}", commission="0") for n in range(LARGE_ROW_COUNT)),
            *edge_cases,
        ],
        POSTS: [
            *[make_post(1, unpaid_payload)] * 2,
            make_post(2, [payload("s1"), payload(None)]),
            make_post(3, None),
        ],
    }
    counters_df = stream_chained_audit_job(
        spark, write_tables(tmp_path, {**RULES, **tables}), NOW
    )
    assert collect_sorted(counters_df) == [
        ("code", "TENOFF", 2, 1, 1, 1, None, None, 2, 0),
        ("day", "2025-06-29", LARGE_ROW_COUNT + 3, 2, 1, 1, 1, 13.5, None, None),
    ]
    assert len(large_passes) == 4


def test_chained_audit_updates_totals_without_rewriting_daily_partitions(
    spark, tmp_path, monkeypatch
):
    store_dir = create_store(
        spark,
        tmp_path,
        {**RULES, SALES: [make_sale(has_leakage=True, leakage_amount=5)]},
    )
    with Store(spark, store_dir) as store:
        store.compact(SALES)
    original_commit, totals = Store.commit, []

    def commit_and_record_totals(store):
        original_commit(store)
        totals.append(stored(spark, store_dir, DAILY_TOTALS))

    monkeypatch.setattr(Store, "commit", commit_and_record_totals)
    posts = [
        make_post(1, payload("unpaid", commission=0)),
        make_post(2, payload("next"), YESTERDAY + DAY),
    ]
    input_dir = write_tables(tmp_path / "input", {POSTS: posts})
    start_chained_audit(spark, input_dir, store_dir, run_at=NOW).awaitTermination()
    assert totals == [
        [(YESTERDAY.date(), 1, 1, 100, 5)],
        [(YESTERDAY.date(), 2, 1, 50, 5), (NOW.date(), 1, 0, 0, 0)],
        [(YESTERDAY.date(), 2, 2, 100, 20), (NOW.date(), 1, 0, 0, 0)],
    ]
    assert stored(spark, store_dir, VALIDATION_REQUESTS) == []
    assert set(store.folders(SALES)) < set(Store(spark, store_dir).folders(SALES))


@pytest.mark.parametrize(
    "before_commit", [1, 2], ids=["at the start", "during capture"]
)
def test_chained_audit_processes_concurrent_requests_for_existing_sales(
    spark, tmp_path, monkeypatch, before_commit
):
    store_dir = create_store(
        spark, tmp_path, {**RULES, SALES: [make_sale("asked"), make_sale("unasked")]}
    )
    requests = [
        make_validation_request(*args)
        for args in enumerate(["asked", "asked", "nowhere", None])
    ]
    original_commit = Store.commit
    commit_counter = count(1)

    def commit_after_concurrent_write(store):
        if next(commit_counter) == before_commit:
            concurrent_store = Store(spark, store_dir)
            concurrent_store.upsert(
                VALIDATION_REQUESTS, create_df(spark, VALIDATION_REQUESTS, requests)
            )
            original_commit(concurrent_store)
        original_commit(store)

    monkeypatch.setattr(Store, "commit", commit_after_concurrent_write)
    input_dir = write_tables(
        tmp_path / "input", {POSTS: [make_post(1, payload("new"))]}
    )
    start_chained_audit(spark, input_dir, store_dir, run_at=NOW).awaitTermination()
    sales = stored(spark, store_dir, SALES, "id", "processed_at")
    assert sales == [("asked", NOW), ("new", NOW), ("unasked", None)]
    assert stored(spark, store_dir, VALIDATION_REQUESTS, "transaction_id") == [
        (None,),
        ("nowhere",),
    ]
