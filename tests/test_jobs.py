"""Tests for the jobs' side effects on the store, in addition to the rows they return."""

import json
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    DAY,
    NOW,
    YESTERDAY,
    make_finding,
    collect_sorted,
    payload,
    make_post,
    make_sale,
    create_store,
    stored,
    make_validation_request,
    write_tables,
)
from tests.shop import STORED_TABLES, PENDING_INPUTS
from tillwatch import tables
from tillwatch.jobs import audits, capture, maintenance, recovery, reporting
from tillwatch.jobs.corrections import replace_resent_sales
from tillwatch.jobs.end_to_end import audit_end_to_end
from tillwatch.operators.recovery import EmptyTeam
from tillwatch.plans.catalog import QUERIES
from tillwatch.policy import AuditPolicy
from tillwatch.sources.store import MissingTable, Store
from tillwatch.streaming.audits import start_live_audit
from tillwatch.tables import (
    ALERT_OUTBOX,
    FINDINGS,
    REPORT_OUTBOX,
    SALES,
    SUMMARIES,
    TASK_OUTBOX,
)

AUDIT_COLUMNS = (
    "has_leakage",
    "leakage_amount",
    "expected_commission",
    "expected_rate",
    "processed_at",
)


@pytest.fixture
def store_dir(spark, tmp_path):
    return create_store(spark, tmp_path, STORED_TABLES)


@pytest.fixture
def input_dir(tmp_path):
    return write_tables(tmp_path / "input", PENDING_INPUTS)


@pytest.fixture
def table(spark, store_dir):
    """Return a function that reads a stored table into a dict keyed by the first selected column."""

    def read_as_dict(table_def, *columns):
        rows = stored(spark, store_dir, table_def, *columns)
        assert len({row[0] for row in rows}) == len(rows)
        return {row[0]: row[1:] for row in rows}

    return read_as_dict


def test_capture_quarantines_invalid_posts_and_queues_validation(
    spark, input_dir, store_dir, table
):
    audits.validate_commissions(spark, store_dir, NOW)
    inserted_df = capture.capture_sales(spark, input_dir, store_dir)
    assert collect_sorted(inserted_df, "id", "processed_at") == [
        ("fine", None),
        ("new", None),
    ]
    bodies = {row["post_id"]: row["body"] for row in PENDING_INPUTS[tables.POSTS]}
    assert table(tables.REJECTED_POSTS, "post_id", "body", "rejections") == {
        2: (bodies[2], [(1, "negative", "negative_amount")]),
        3: (bodies[3], [(0, None, "unreadable")]),
    }
    results_df = audits.validate_commissions(spark, store_dir, NOW)
    assert collect_sorted(results_df, "transaction_id", "has_leakage") == [
        ("fine", False),
        ("new", True),
    ]


def test_export_load_inserts_first_line_per_new_id(spark, tmp_path, store_dir, table):
    rows = [
        make_sale("clean", buyer_id="late"),
        make_sale("x", buyer_id="zed"),
        make_sale("x"),
        make_sale("y", "-1"),
    ]
    lines = [json.dumps(row, default=str) for row in rows]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "sales.json").write_text("\n".join([*lines, "junk", "junk"]))
    capture.insert_exported_sales(spark, str(tmp_path / "export"), store_dir, NOW)
    buyers = table(SALES, "id", "buyer_id")
    assert (buyers["clean"], buyers["x"], "y" in buyers) == (("bob",), ("zed",), False)
    assert table(tables.REJECTED_LINES, "line", "violations") == {
        "junk": ("unreadable",),
        lines[3]: ("negative_amount",),
    }


def test_validation_marks_sales_and_alerts_only_on_new_findings(
    spark, store_dir, table
):
    audits.validate_commissions(spark, store_dir, NOW)
    audit_values = table(SALES, "id", *AUDIT_COLUMNS)
    assert audit_values["clean"] == (False, 0, 15, 15, NOW)
    assert audit_values["unpaid"] == audit_values["known"] == (True, 15, 15, 15, NOW)
    assert audit_values["coded"] == (False, 0, None, None, None)
    findings = table(
        FINDINGS, "transaction_id", "id", "status", "created_at", "evidence"
    )
    new_id, status, created_at, evidence = findings["unpaid"]
    assert (new_id > 90_000, status, created_at) == (True, "detected", NOW)
    assert json.loads(evidence)["calculation"]["difference"] == "$15.00"
    assert list(table(ALERT_OUTBOX, "transaction_id")) == ["unpaid"]
    quarantined = table(
        tables.VALIDATION_REQUESTS.quarantine, "request_id", "transaction_id"
    )
    assert quarantined == {4: ("nowhere",), 5: (None,)}


def test_discount_validation_quarantines_invalid_requests_and_issues(
    spark, input_dir, store_dir, table
):
    inserted_df = audits.validate_discounts(spark, input_dir, store_dir)
    columns = (
        "request_id",
        "discount_code",
        "expected_amount",
        "actual_amount",
        "created_at",
    )
    assert collect_sorted(inserted_df, *columns) == [(1, "NOPE", 0, 0, YESTERDAY)]
    quarantined = table(
        tables.DISCOUNT_REQUESTS.quarantine, "request_id", "body", "violations"
    )
    assert quarantined == {4: ("not json", "unreadable")}
    assert list(table(tables.REJECTED_DISCOUNT_ISSUES, "transaction_id")) == ["nowhere"]
    assert table(ALERT_OUTBOX, "transaction_id") == {}


def test_mark_any_leakage_is_independent_of_validator_order(spark, tmp_path, input_dir):
    sale_ids = ["coded", "unpaid", "clean", "flagged"]
    flagged_sale = make_sale("flagged", has_leakage=True, leakage_amount="3")
    initial_tables = {
        **STORED_TABLES,
        SALES: [*STORED_TABLES[SALES], flagged_sale],
        tables.VALIDATION_REQUESTS: [
            make_validation_request(*args) for args in enumerate(sale_ids)
        ],
    }
    validators = [
        partial(audits.validate_commissions, run_at=NOW),
        partial(audits.validate_discounts, input_dir=input_dir),
    ]
    for order in (1, -1):
        store_dir = create_store(spark, tmp_path / str(order), initial_tables)
        for validate in validators[::order]:
            validate(spark, store_dir=store_dir, mark_any_leakage=True)
        audited_df = (
            Store(spark, store_dir).read(SALES).filter(f"processed_at = '{NOW}'")
        )
        assert collect_sorted(audited_df, "id", "has_leakage", "leakage_amount") == [
            ("clean", False, 0),
            ("coded", True, 0),
            ("flagged", True, 3),
            ("unpaid", True, 15),
        ]


def test_backlog_audit_processes_pending_sales_and_skips_audited_sales(
    spark, store_dir, table
):
    audits.audit_backlog(spark, store_dir, NOW)
    assert table(SALES, "id", *AUDIT_COLUMNS) == {
        "clean": (False, 0, 15, 15, NOW),
        "unpaid": (True, 15, 15, 15, NOW),
        "known": (True, 15, 15, 15, NOW),
        "coded": (True, 0, 13.5, 15, NOW),
        "audited": (True, 5, None, None, YESTERDAY),
        "test_1": (False, 0, None, None, YESTERDAY),
    }
    assert len(table(FINDINGS, "id")) == len(STORED_TABLES[FINDINGS]) + 2
    assert list(table(ALERT_OUTBOX, "transaction_id")) == ["unpaid"]


def test_trial_stays_pending_during_grace_period_then_is_flagged(spark, tmp_path):
    trial = make_sale(gross="0", commission="0", is_free_trial=True, created_at=NOW)
    store_dir = create_store(
        spark, tmp_path, {**STORED_TABLES, SALES: [trial], FINDINGS: []}
    )
    policy = AuditPolicy(trial_grace_days=7)
    in_grace_df = audits.audit_backlog(spark, store_dir, NOW + 6 * DAY, policy)
    assert collect_sorted(in_grace_df, "finding_count", "processed_at") == [(0, None)]
    audits.audit_backlog(spark, store_dir, NOW + 7 * DAY, policy)
    assert stored(spark, store_dir, FINDINGS, "leakage_type") == [
        ("free_trial_unpaid",)
    ]


def test_backlog_does_not_recreate_archived_finding_or_reuse_its_id(spark, tmp_path):
    closed_fields = {"leakage_type": "missing_commission", "status": "recovered"}
    old_finding = make_finding(
        90_000, transaction_id="known", created_at=NOW - 91 * DAY, **closed_fields
    )
    store_dir = create_store(
        spark, tmp_path, {**STORED_TABLES, FINDINGS: [old_finding]}
    )
    maintenance.archive_old_records(spark, store_dir, NOW)
    inserted_df = audits.record_backlog_findings(spark, store_dir, NOW)
    assert collect_sorted(inserted_df, "transaction_id", "id > 90000") == [
        ("coded", True),
        ("unpaid", True),
    ]


def test_daily_report_upserts_summary_with_breakdowns(spark, store_dir, table):
    summary = reporting.report_yesterday(spark, store_dir, NOW).first()
    assert (summary.id, summary.total_transactions, summary.leakage_percentage) == (
        2,
        5,
        20,
    )
    assert summary.leakage_by_type == {
        "missing_commission": (1, 15),
        "wrong_rate": (2, 10),
    }
    assert summary.top_sellers == [("ann", 1, 5)]
    assert table(SUMMARIES, "id", "total_findings") == {1: (0,), 2: (3,)}
    messages = table(REPORT_OUTBOX, "report_date", "share_text")
    assert messages == {summary.report_date: ("1 / 5 (20.0%)",)}


def test_backfill_updates_summary_for_late_arriving_sale(
    spark, tmp_path, store_dir, table
):
    empty_day = YESTERDAY - DAY
    reporting.backfill_summaries(spark, store_dir, NOW)
    before = table(SUMMARIES, "report_date", "id", "total_transactions")
    late_dir = write_tables(
        tmp_path / "late", {tables.POSTS: [make_post(1, payload("late"), at=empty_day)]}
    )
    capture.capture_sales(spark, late_dir, store_dir)
    reporting.backfill_summaries(spark, store_dir, NOW)
    original_id, sale_count = before[empty_day.date()]
    assert sale_count == 0
    assert len({summary_id for summary_id, _ in before.values()}) == len(before)
    after = table(SUMMARIES, "report_date", "id", "total_transactions")
    assert after == {**before, empty_day.date(): (original_id, 1)}


def test_each_assignment_run_takes_next_findings_and_restarts_round_robin(
    spark, tmp_path
):
    cases = [
        ("50", "critical"),
        ("25", "high"),
        ("10", "medium"),
        ("9", "low"),
        ("1", "critical"),
    ]
    findings = [
        make_finding(n, amount, severity=severity)
        for n, (amount, severity) in enumerate(cases)
    ]
    store_dir = create_store(spark, tmp_path, {**STORED_TABLES, FINDINGS: findings})
    columns = ("finding_id", "assigned_to_name", "priority_score")
    first_run_df = recovery.assign_findings(spark, store_dir, NOW, limit=3)
    assert collect_sorted(first_run_df, *columns) == [
        (0, "li", 500),
        (1, "zoe", 125),
        (2, "li", 20),
    ]
    second_run_at = NOW + timedelta(hours=4)
    assert collect_sorted(
        recovery.assign_findings(spark, store_dir, second_run_at, 1), *columns
    ) == [(3, "li", 9)]
    assert stored(spark, store_dir, FINDINGS, "id", "status", "assigned_at")[2:] == [
        (2, "investigating", NOW),
        (3, "investigating", second_run_at),
        (4, "detected", None),
    ]
    assert len(stored(spark, store_dir, TASK_OUTBOX, "finding_id")) == 4


def test_assignment_by_priority_prefers_small_critical_loss(spark, tmp_path):
    findings = [
        make_finding(1, "9", severity="low"),
        make_finding(2, "1", severity="critical"),
    ]
    store_dir = create_store(spark, tmp_path, {**STORED_TABLES, FINDINGS: findings})
    assigned_df = recovery.assign_findings(
        spark, store_dir, NOW, limit=1, by_priority=True
    )
    assert collect_sorted(assigned_df, "finding_id", "priority_score") == [(2, 10)]


def test_assignment_with_empty_team_fails_before_any_write(
    spark, tmp_path, monkeypatch
):
    store_dir = create_store(
        spark, tmp_path, {**STORED_TABLES, tables.RECOVERY_TEAM: []}
    )
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", pytest.fail)
    with pytest.raises(EmptyTeam):
        recovery.assign_findings(spark, store_dir, NOW)


def test_rejected_status_change_stays_rejected_on_rerun(
    spark, input_dir, store_dir, table
):
    for _ in range(2):
        recovery.apply_status_changes(spark, input_dir, store_dir)
    assert table(FINDINGS, "id", "status")[1] == ("investigating",)
    assert table(tables.REJECTED_CHANGES, "change_id", "status_before", "reason") == {
        1: ("detected", "illegal_move"),
        3: (None, "unknown_finding"),
    }


def test_purge_deletes_exactly_the_records_it_returns(spark, store_dir, table):
    deleted_df = maintenance.purge_sales(spark, store_dir, ["test_%"])
    assert collect_sorted(deleted_df, "record_id") == [("3",), ("test_1",)]
    assert list(table(SALES, "id")) == ["audited", "clean", "coded", "known", "unpaid"]
    assert list(table(FINDINGS, "id")) == [1, 2, 90_000]


@pytest.mark.parametrize("purge_first", [True, False])
def test_replacing_resent_sale_deletes_old_messages_and_creates_new_alert(
    spark, tmp_path, purge_first
):
    queue = {tables.VALIDATION_REQUESTS: [make_validation_request(1, "s1")]}
    initial_tables = {
        **STORED_TABLES,
        **queue,
        SALES: [make_sale(commission="0")],
        FINDINGS: [],
    }
    store_dir = create_store(spark, tmp_path, initial_tables)
    audits.audit_backlog(spark, store_dir, NOW)
    [(old_id,)] = collect_sorted(
        recovery.assign_findings(spark, store_dir, NOW), "finding_id"
    )

    resent_post = make_post(
        1, payload(amount=200, commission=0, net_to_seller=200), at=NOW
    )
    posts_dir = write_tables(tmp_path / "input", {tables.POSTS: [resent_post]})
    if purge_first:
        maintenance.purge_sales(spark, store_dir, ["s1"])
        start_live_audit(spark, posts_dir, store_dir).awaitTermination()
    else:
        replace_resent_sales(spark, posts_dir, store_dir, NOW)
    read_rows = partial(stored, spark, store_dir)
    assert read_rows(SALES, "gross_amount", "created_at") == [(200, NOW)]
    assert read_rows(FINDINGS, "leakage_amount", "status", f"id > {old_id}") == [
        (30, "detected", True)
    ]
    assert read_rows(ALERT_OUTBOX, "amount_text") == [("$30.00",)]
    assert (
        read_rows(TASK_OUTBOX)
        == read_rows(tables.ASSIGNMENTS)
        == read_rows(tables.VALIDATION_REQUESTS)
        == []
    )


def test_removed_summary_can_be_regenerated(spark, store_dir, table):
    assert collect_sorted(
        reporting.remove_summary(spark, store_dir, YESTERDAY.date()), "id"
    ) == [(1,)]
    reporting.report_yesterday(spark, store_dir, NOW)
    assert table(SUMMARIES, "report_date", "total_transactions")[YESTERDAY.date()] == (
        5,
    )


def test_archiving_does_not_change_dry_runs_or_historical_reports(spark, tmp_path):
    created_at = NOW - 91 * DAY
    audit_values = {
        "has_leakage": True,
        "leakage_amount": "5",
        "processed_at": created_at,
    }
    old_records = {
        SALES: [make_sale(commission="10", created_at=created_at, **audit_values)],
        FINDINGS: [make_finding(status="recovered", created_at=created_at)],
    }
    store_dir = create_store(spark, tmp_path, {**STORED_TABLES, **old_records})
    query_names = (
        "leakage_mark_repair flagged_without_findings reaudit_drift financial_impact report_outbox"
        " seller_open_balances"
    ).split()

    def run_queries():
        return [collect_sorted(QUERIES[name](spark, store_dir)) for name in query_names]

    before = run_queries()
    maintenance.archive_old_records(spark, store_dir, NOW)
    assert stored(spark, store_dir, FINDINGS) == []
    assert run_queries() == before


def test_union_of_archived_and_live_records_equals_original_tables(spark, store_dir):
    before = {
        table_def: stored(spark, store_dir, table_def)
        for table_def in (FINDINGS, SUMMARIES)
    }
    archived_df = maintenance.archive_old_records(spark, store_dir, NOW)
    assert collect_sorted(archived_df, "id", "record_date") == [
        (1, date(2025, 1, 1)),
        (90_000, date(2025, 3, 31)),
    ]
    for table_def, rows in before.items():
        archived_rows = stored(spark, store_dir, table_def.archive)
        assert len(archived_rows) == 1
        assert sorted(stored(spark, store_dir, table_def) + archived_rows) == rows


def test_archived_finding_counts_toward_leakage_flag_until_purged(spark, tmp_path):
    created_at = NOW - 91 * DAY
    flagged_sale = make_sale(
        has_leakage=True,
        leakage_amount="5",
        created_at=created_at,
        processed_at=created_at,
    )
    old_records = {
        SALES: [flagged_sale],
        FINDINGS: [make_finding(status="recovered", created_at=created_at)],
    }
    store_dir = create_store(
        spark, tmp_path, {**STORED_TABLES, SUMMARIES: [], **old_records}
    )
    for _ in range(2):
        reporting.backfill_summaries(spark, store_dir, NOW)
        maintenance.archive_old_records(spark, store_dir, NOW)
    assert stored(spark, store_dir, SUMMARIES.archive, "total_findings") == [(1,)]
    assert maintenance.repair_marks(spark, store_dir).isEmpty()
    health = dict(collect_sorted(maintenance.check_health(spark, store_dir, NOW)))
    assert health["leakage_findings"] == health["flagged_without_findings"] == 0
    assert maintenance.purge_sales(spark, store_dir, ["s1"]).count() == 2
    assert stored(spark, store_dir, FINDINGS.archive) == []


def test_repair_marks_is_idempotent(spark, store_dir, table):
    assert collect_sorted(maintenance.repair_marks(spark, store_dir), "id") == [
        ("test_1",)
    ]
    assert table(SALES, "id", "has_leakage", "leakage_amount")["test_1"] == (True, 5)
    assert maintenance.repair_marks(spark, store_dir).isEmpty()


def test_compaction_rewrites_files_and_preserves_rows(spark, store_dir):
    audits.audit_backlog(spark, store_dir, NOW)
    updated_tables = (SALES, FINDINGS, ALERT_OUTBOX)
    before = [stored(spark, store_dir, table_def) for table_def in updated_tables]
    maintenance.compact_store(spark, store_dir)
    assert [
        stored(spark, store_dir, table_def) for table_def in updated_tables
    ] == before
    assert [
        len(Store(spark, store_dir).folders(table_def)) for table_def in updated_tables
    ] == [2, 3, 1]


def test_health_check_raises_with_missing_table_name(spark, tmp_path):
    store_dir = create_store(
        spark, tmp_path, {t: r for t, r in STORED_TABLES.items() if t is not SUMMARIES}
    )
    with pytest.raises(MissingTable, match=SUMMARIES.name):
        maintenance.check_health(spark, store_dir, NOW)


def test_end_to_end_audit_populates_store_seeded_with_reference_tables(
    spark, tmp_path, input_dir
):
    reference_tables = (
        tables.PRICING_RULES,
        tables.DISCOUNT_RULES,
        tables.RECOVERY_TEAM,
    )
    store_dir = create_store(
        spark,
        tmp_path,
        {table_def: STORED_TABLES[table_def] for table_def in reference_tables},
    )
    audit_end_to_end(spark, input_dir, store_dir, NOW)

    def read_rows(table_def, *columns):
        return stored(spark, store_dir, table_def, *columns)

    assert read_rows(SALES, "id", *AUDIT_COLUMNS) == [
        ("clean", False, 0, 15, 15, NOW),
        ("fine", False, 0, 15, 15, NOW),
        ("new", True, 15, 15, 15, NOW),
    ]
    assert read_rows(FINDINGS, "status", "created_at") == [("investigating", YESTERDAY)]
    assert read_rows(SUMMARIES, "leakage_percentage", "critical_findings") == [
        (Decimal("33.3"), 1)
    ]
    assert read_rows(tables.REJECTED_POSTS, "post_id") == [(2,), (3,)]
    assert (
        read_rows(ALERT_OUTBOX, "amount_text")
        == read_rows(REPORT_OUTBOX, "total_text")
        == [("$15.00",)]
    )
    assert read_rows(TASK_OUTBOX, "recipient") == [("li@team.example",)]

    today_dir = write_tables(
        tmp_path / "today", {tables.POSTS: [make_post(9, payload("later"), at=NOW)]}
    )
    audit_end_to_end(spark, today_dir, store_dir, NOW + DAY)
    summary_timestamps = read_rows(SUMMARIES, "report_date", "created_at")
    assert summary_timestamps == [(YESTERDAY.date(), NOW), (NOW.date(), NOW + DAY)]
