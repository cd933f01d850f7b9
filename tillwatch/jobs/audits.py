"""Audit jobs that save findings, sale leakage flags and alerts to the store in one commit."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import assign, quoted
from tillwatch.functions.times import timestamp_literal
from tillwatch.jobs.capture import capture
from tillwatch.operators import commission, discounts, ingest, marks, messages
from tillwatch.operators.checks import FINDING_COLUMNS
from tillwatch.operators.constraints import (
    UNKNOWN_SALE,
    apply_defaults,
    check_foreign_key,
    split_valid_and_rejected,
    find_unknown_sale_ids,
)
from tillwatch.operators.findings import LOSS_KEY
from tillwatch.operators.keys import first_per_key, highest_id, assign_missing_ids
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.scratch import materialize, staged
from tillwatch.runtime.session import shuffle_partitions
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.folders import read_table, read_tables
from tillwatch.sources.store import Store
from tillwatch.tables import (
    ALERT_OUTBOX,
    ALL_FINDINGS,
    DISCOUNT_REQUESTS,
    DISCOUNT_RULES,
    FINDINGS,
    REJECTED_DISCOUNT_ISSUES,
    PRICING_RULES,
    SALES,
    VALIDATION_REQUESTS,
)

# Store counter that avoids scanning existing findings when assigning new ids.
MAX_FINDING_ID_KEY = "highest finding id"


def validate_commissions(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
    mark_any_leakage: bool = False,
) -> DataFrame:
    """Process the store's queued validation requests and clear the queue.

    Sales are flagged from the commission audit only or, with ``mark_any_leakage``, from all their
    findings. Returns the audit result for each requested sale.
    """
    with Store(spark, store_dir) as store:
        requests = store.read(VALIDATION_REQUESTS)
        results = process_validation_requests(
            store, requests, run_at, policy, mark_any_leakage
        )
        store.clear(VALIDATION_REQUESTS)
    return results.selectExpr(
        "transaction_id",
        "has_leakage",
        "leakage_type",
        "severity",
        "leakage_amount",
        "expected_commission",
        "expected_rate",
    )


def validate_discounts(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    policy: AuditPolicy = DEFAULT_POLICY,
    mark_any_leakage: bool = False,
) -> DataFrame:
    """Validate the input discount requests and store a finding for each new issue.

    If several requests raise the same issue for a sale, the finding takes its details and timestamp
    from the earliest. Invalid requests and issues for unknown sales are quarantined. With
    ``mark_any_leakage``, the requested sales are flagged from all their findings.

    Returns the new findings.
    """
    requests = read_table(spark, input_dir, DISCOUNT_REQUESTS)
    with Store(spark, store_dir) as store:
        with staged(ingest.parse_discount_requests(requests)) as parsed_requests:
            sales = store.read(SALES)
            inserted = _process_discount_requests(store, parsed_requests, sales, policy)
            if mark_any_leakage:
                with staged(
                    ingest.get_requested_sales(
                        sales, ingest.get_requested_uses(parsed_requests)
                    )
                ) as requested_sales:
                    store.upsert(
                        SALES, _flag_sales_from_findings(store, requested_sales)
                    )
    return assign(
        inserted, discount_code="get_json_object(evidence, '$.discount_code')"
    )


def validate_both(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Process the input commission and discount requests, flagging sales for any leakage type.

    The sales table is scanned once and updated once. In between, each validator flags its subset of
    the requested sales and passes the rest through unchanged.

    Returns each sale referenced by either request type, with ``finding_count`` and leakage flags.
    """
    commission_requests, discount_requests = read_tables(
        spark, input_dir, VALIDATION_REQUESTS, DISCOUNT_REQUESTS
    )
    parsed_requests = materialize(ingest.parse_discount_requests(discount_requests))

    def check_commissions(store: Store, sales: DataFrame) -> DataFrame:
        commission_sales = sales.filter("for_commission")
        other_sales = sales.filter("NOT for_commission")
        audited = process_validation_requests(
            store, commission_requests, run_at, policy, held=commission_sales
        )
        return audited[sales.columns].union(other_sales)

    def check_discounts(store: Store, sales: DataFrame) -> DataFrame:
        discount_sales = sales.filter("for_discount")
        other_sales = sales.filter("NOT for_discount")
        _process_discount_requests(store, parsed_requests, discount_sales, policy)
        return _flag_sales_from_findings(store, discount_sales)[sales.columns].union(
            other_sales
        )

    # Two validators cover up to twice as many sales, so double the shuffle partitions to keep the
    # task size the same.
    with (
        shuffle_partitions(
            spark, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        Store(spark, store_dir) as store,
        staged(
            _get_requested_sales(
                store, commission_requests, ingest.get_requested_uses(parsed_requests)
            )
        ) as requested_sales,
        staged(check_commissions(store, requested_sales)) as commission_checked,
    ):
        updated_sales = store.upsert(SALES, check_discounts(store, commission_checked))
    with_counts = updated_sales.join(
        marks.aggregate_findings_per_sale(store.read(ALL_FINDINGS)), "id", "left"
    )
    return with_counts.selectExpr(
        "id",
        "coalesce(finding_count, 0) AS finding_count",
        "has_leakage",
        "leakage_amount",
    )


def audit_backlog(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run both audits on all pending sales and return them with flags and ``finding_count``."""
    with Store(spark, store_dir) as store:
        pending_sales = commission.pending(store.read(SALES))
        audited = audit_sales(
            store, pending_sales, run_at, policy, chosen_by=commission.IS_PENDING
        )
    return audited.selectExpr(
        "id",
        "finding_count",
        "has_leakage",
        "leakage_amount",
        "expected_commission",
        "expected_rate",
        "processed_at",
    )


def record_backlog_findings(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Store and return new findings for the pending sales without updating the sales."""
    with Store(spark, store_dir) as store:
        pending_sales = commission.pending(store.read(SALES))
        findings = marks.collect_all_findings(
            pending_sales, *_read_rules(store), run_at, policy
        )
        return record_findings(store, findings, run_at)


def audit_sales(
    store: Store,
    sales: DataFrame,
    run_at: datetime,
    policy: AuditPolicy,
    chosen_by: str | None = None,
    found_at: str | None = None,
) -> DataFrame:
    """Run both audits on the given stored sales and return the written rows with ``finding_count``.

    Descriptions and evidence are computed afterwards, only for the few sales flagged with leakage.

    Args:
        chosen_by: optional SQL predicate that matches exactly these sales in the store.
        found_at: SQL expression for the finding timestamp, such as ``sold_at``. Defaults to the
            run time.
    """
    rules = _read_rules(store)
    written = store.write(
        SALES, marks.mark_sales(sales, *rules, run_at, policy), ["finding_count"]
    )
    flagged_sales = written.rows.filter("has_leakage")
    findings = marks.collect_all_findings(flagged_sales, *rules, run_at, policy)
    timestamped = assign(findings, created_at=found_at or timestamp_literal(run_at))
    run_in_parallel(
        store.spark,
        lambda: store.put(SALES, written, chosen_by),
        lambda: _enqueue_alerts(
            store, record_findings(store, timestamped, of=flagged_sales), policy
        ),
    )
    return written.rows


def process_validation_requests(
    store: Store,
    requests: DataFrame,
    run_at: datetime,
    policy: AuditPolicy,
    mark_any_leakage: bool = False,
    held: DataFrame | None = None,
) -> DataFrame:
    """Audit the commission of the requested sales and quarantine requests with no matching sale.

    The sales table is scanned once, and all later steps reuse the matched rows.

    Args:
        held: the requested sales, if the caller has already loaded them and will save them itself.
            These sales, flagged from all their findings, are returned instead of the audit results.
    """
    rules = store.read(PRICING_RULES)

    def compute_results(sales: DataFrame) -> DataFrame:
        audited = commission.audit_commission(sales, rules, run_at, policy)
        return marks.mark_commission(audited, run_at, policy)

    def record_and_alert(sales: DataFrame) -> None:
        findings = commission.with_evidence(
            compute_results(sales).filter("has_leakage")
        )
        inserted = record_findings(
            store, findings.selectExpr(*FINDING_COLUMNS), run_at, of=sales
        )
        _enqueue_alerts(store, inserted, policy)

    def quarantine_unmatched(sales: DataFrame) -> None:
        matched_ids = sales.selectExpr("id AS transaction_id")
        unmatched = requests.join(matched_ids, "transaction_id", "left_anti").distinct()
        rejected = assign(unmatched, violations=quoted(UNKNOWN_SALE))
        store.append_new(VALIDATION_REQUESTS.quarantine, rejected)

    def audit_and_flag(sales: DataFrame) -> DataFrame:
        run_in_parallel(
            store.spark,
            partial(record_and_alert, sales),
            partial(quarantine_unmatched, sales),
        )
        audited = compute_results(
            assign(sales, mark="struct(has_leakage, leakage_amount)")
        )
        with_original_flags = audited.drop("has_leakage", "leakage_amount").select(
            "*", "mark.*"
        )
        return _flag_sales_from_findings(store, with_original_flags)

    if held is not None:
        return audit_and_flag(held)
    requested_sales = ingest.get_requested_sales(store.read(SALES), requests)
    if mark_any_leakage:
        with staged(requested_sales) as sales:
            return compute_results(store.upsert(SALES, audit_and_flag(sales)))
    written = store.write(SALES, compute_results(requested_sales))
    steps = (
        partial(step, written.rows) for step in (record_and_alert, quarantine_unmatched)
    )
    run_in_parallel(store.spark, partial(store.put, SALES, written), *steps)
    return compute_results(written.rows)


def capture_and_audit(
    store: Store, posts: DataFrame, run_at: datetime, policy: AuditPolicy
) -> DataFrame:
    """Audit, store and return the new sales in ``posts``, dating their findings at ``sold_at``."""
    rules = _read_rules(store)
    store.create(SALES)
    store.create(FINDINGS)
    inserted = capture(
        store, posts, mark=lambda sales: marks.mark_sales(sales, *rules, run_at, policy)
    )
    record_new_sale_findings(store, inserted, run_at, policy, found_at="sold_at")
    return inserted


def record_new_sale_findings(
    store: Store,
    audited_sales: DataFrame,
    run_at: datetime,
    policy: AuditPolicy,
    found_at: str,
) -> None:
    """Store findings and alerts for new sales, which need no check against existing records."""
    findings = marks.collect_all_findings(
        audited_sales.filter("has_leakage"), *_read_rules(store), run_at, policy
    )
    inserted = _append_findings(
        store, apply_defaults(assign(findings, created_at=found_at), FINDINGS)
    )
    run_in_parallel(
        store.spark,
        lambda: store.append(
            ALERT_OUTBOX, messages.alerts(inserted, policy.dashboard_url)
        ),
        lambda: _update_max_finding_id(store, inserted),
    )


def record_findings(
    store: Store,
    findings: DataFrame,
    run_at: datetime | None = None,
    of: DataFrame | None = None,
) -> DataFrame:
    """Insert findings with a new (sale, type) key in the detected status, and return them.

    Archived findings are checked too, so a loss that was recovered long ago is not raised again.

    Args:
        run_at: the timestamp for findings that have no ``created_at``.
        of: the sales the findings belong to, used to avoid shuffling the stored findings of other
            sales.
    """
    existing_keys = store.read(ALL_FINDINGS).select(*LOSS_KEY).distinct()
    if of is not None:
        audited_ids = of.selectExpr("id AS transaction_id")
        candidate_keys, _ = split_by_bloom_filter(existing_keys, audited_ids)
        existing_keys = candidate_keys.join(audited_ids, "transaction_id", "left_semi")
    new_findings = apply_defaults(
        findings.join(existing_keys, LOSS_KEY, "left_anti"), FINDINGS, run_at
    )
    inserted = _append_findings(store, new_findings)
    _update_max_finding_id(store, inserted)
    return inserted


def get_max_finding_id(store: Store) -> int:
    """Return the highest finding id ever assigned, scanning only if the counter is not set."""
    return store.counters.get(MAX_FINDING_ID_KEY) or highest_id(
        store.read(ALL_FINDINGS)
    )


def quarantine_requests(store: Store, parsed_requests: DataFrame) -> None:
    """Quarantine each invalid discount request once, with its body and rejection reason."""
    store.append_new(
        DISCOUNT_REQUESTS.quarantine, parsed_requests.filter("violations != ''")
    )


def _append_findings(store: Store, new_findings: DataFrame) -> DataFrame:
    return store.append(
        FINDINGS, assign_missing_ids(new_findings, get_max_finding_id(store), LOSS_KEY)
    )


def _update_max_finding_id(store: Store, new_findings: DataFrame) -> None:
    if max_id := highest_id(new_findings):
        store.counters[MAX_FINDING_ID_KEY] = max_id


def _get_requested_sales(
    store: Store, commission_requests: DataFrame, discount_uses: DataFrame
) -> DataFrame:
    """Return the requested sales with boolean ``for_commission`` and ``for_discount`` columns."""
    all_requests = commission_requests.selectExpr(
        "transaction_id", "false AS is_use"
    ).union(discount_uses.selectExpr("transaction_id", "true AS is_use"))
    return ingest.get_requested_sales(
        store.read(SALES),
        all_requests,
        for_commission="any(NOT is_use)",
        for_discount="any(is_use)",
    )


def _process_discount_requests(
    store: Store, parsed_requests: DataFrame, sales: DataFrame, policy: AuditPolicy
) -> DataFrame:
    """Record discount issues, quarantine invalid requests and return the new findings.

    ``sales`` must include every stored sale that a request references.
    """
    discount_uses = ingest.get_requested_uses(parsed_requests)
    inserted, _ = run_in_parallel(
        store.spark,
        lambda: _record_requested_issues(store, discount_uses, sales, policy),
        lambda: quarantine_requests(store, parsed_requests),
    )
    return inserted


def _record_requested_issues(
    store: Store, discount_uses: DataFrame, sales: DataFrame, policy: AuditPolicy
) -> DataFrame:
    issues = discounts.discount_findings(
        discount_uses, store.read(DISCOUNT_RULES), policy
    ).selectExpr(*FINDING_COLUMNS, "discount_code", "request_id", "received_at")
    earliest_issues = first_per_key(
        issues, LOSS_KEY, order=["received_at", "request_id"]
    )
    with staged(
        check_foreign_key(earliest_issues, find_unknown_sale_ids(discount_uses, sales))
    ) as validated:
        matched, unmatched = split_valid_and_rejected(validated)
        findings = assign(matched, created_at="received_at")
        inserted, _ = run_in_parallel(
            store.spark,
            lambda: record_findings(
                store, findings, of=findings.selectExpr("transaction_id AS id")
            ),
            lambda: store.append_new(REJECTED_DISCOUNT_ISSUES, unmatched),
        )
    return inserted


def _flag_sales_from_findings(store: Store, sales: DataFrame) -> DataFrame:
    return marks.mark_sales_from_findings(sales, store.read(ALL_FINDINGS))


def _enqueue_alerts(store: Store, new_findings: DataFrame, policy: AuditPolicy) -> None:
    store.append_new(ALERT_OUTBOX, messages.alerts(new_findings, policy.dashboard_url))


def _read_rules(store: Store) -> tuple[DataFrame, DataFrame]:
    return store.read(PRICING_RULES), store.read(DISCOUNT_RULES)
