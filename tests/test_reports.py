"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.rows import (
    DAY,
    NOW,
    MICROSECOND,
    YESTERDAY,
    make_finding,
    collect_sorted,
    make_pricing_rule,
    make_sale,
    write_tables,
)
from tillwatch.plans.catalog import QUERIES
from tillwatch.tables import (
    DISCOUNT_RULES,
    FINDINGS,
    PRICING_RULE_UPDATES,
    PRICING_RULES,
    RATE_HISTORY,
    SALES,
    SUMMARIES,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, tables, *columns):
        return collect_sorted(
            QUERIES[name](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_report


def test_financial_impact_counts_each_sale_once_and_excludes_orphan_findings(report):
    sales = [
        make_sale(has_leakage=True, leakage_amount="7"),
        make_sale("s2", "200", leakage_amount=None),
    ]
    findings = [
        make_finding(1, "5", status="recovered"),
        make_finding(2, "2"),
        make_finding(3, "90", transaction_id="gone", status="recovered"),
    ]
    totals = report("financial_impact", {SALES: sales, FINDINGS: findings})
    assert totals == [(2, 1, 300, 30, 7, Decimal("2.33"), 2, 1, 5)]


def test_higher_rate_flags_one_sale_and_lower_minimum_price_clears_another(report):
    tables = {
        PRICING_RULES: [make_pricing_rule()],
        PRICING_RULE_UPDATES: [
            {
                **make_pricing_rule(base_take_rate="20", minimum_price="10"),
                "update_id": 1,
            }
        ],
        SALES: [
            make_sale("fine"),
            make_sale("short", commission="10"),
            make_sale("cheap", "40", "8"),
        ],
    }
    assert report("pricing_change_impact", tables) == [
        ("pottery", "lesson", 3, 2, 2, 5, 15, 1, 1)
    ]


def test_reaudit_classifies_each_drift_type(report):
    commissions = {"missed": "0", "changed": "9", "same": "10", "clean": "15"}
    sales = [
        make_sale(sale_id, commission=amount, processed_at=NOW)
        for sale_id, amount in commissions.items()
    ]
    reported = enumerate(["changed", "same", "clean", "pending"])
    tables = {
        SALES: [*sales, make_sale("pending")],
        FINDINGS: [
            make_finding(finding_id, transaction_id=sale_id)
            for finding_id, sale_id in reported
        ],
        PRICING_RULES: [make_pricing_rule()],
        DISCOUNT_RULES: [],
    }
    assert report("reaudit_drift", tables) == [
        ("changed", "wrong_rate", "amount_changed", 5, 6),
        ("clean", "wrong_rate", "no_longer_found", 5, None),
        ("missed", "missing_commission", "missed", None, 15),
    ]


def test_abuse_ring_requires_two_suspicious_sales_per_edge(report):
    pairs = [("bob", "zed")] * 2 + [("bob", "ann")] * 3 + [("cy", "ann")]
    sales = [
        make_sale(f"s{n}", buyer_id=buyer, seller_id=seller)
        for n, (buyer, seller) in enumerate(pairs)
    ]
    overrides = {"leakage_type": "invalid_code"}
    findings = [
        make_finding(n, transaction_id=f"s{n % 6}", **overrides) for n in range(9)
    ]
    assert report("discount_abuse_rings", {SALES: sales, FINDINGS: findings}) == [
        ("buyer", "bob", "ann", 3, 5),
        ("seller", "ann", "ann", 3, 5),
        ("seller", "zed", "ann", 3, 5),
    ]


def test_open_balances_deduplicate_findings_and_treat_null_status_as_open(report):
    findings = [
        make_finding(1, "5"),
        make_finding(2, "99"),
        make_finding(
            3, "-1", leakage_type="a", status=None, created_at=YESTERDAY - DAY
        ),
        make_finding(
            4, "7", leakage_type="b", status="recovered", created_at=YESTERDAY - 9 * DAY
        ),
        make_finding(5, "2", leakage_type="c", status="written_off"),
    ]
    balances = report(
        "seller_open_balances", {SALES: [make_sale()], FINDINGS: findings}
    )
    assert balances == [("ann", 2, 4, 7, 2, YESTERDAY - DAY)]


def test_monthly_outcomes_use_median_resolution_time_of_closed_findings(report):
    findings = [
        make_finding(1, "10", status="recovered", resolved_at=YESTERDAY + HOUR),
        make_finding(2, "5", status="written_off", resolved_at=YESTERDAY + 4 * HOUR),
        make_finding(3, "15", resolved_at=NOW),
        make_finding(4, "99", created_at=None),
    ]
    assert report("recovery_outcomes_by_month", {FINDINGS: findings}) == [
        (date(2025, 6, 1), "wrong_rate", 3, 30, 10, 5, Decimal("33.3"), 2.5)
    ]


def test_hourly_throughput_includes_only_processed_sales_created_today(report):
    midnight = datetime(2025, 6, 30)
    sales = [
        make_sale(
            "a", created_at=midnight, processed_at=midnight + timedelta(seconds=1.01)
        ),
        make_sale("b", created_at=midnight, processed_at=midnight, has_leakage=True),
        make_sale("early", created_at=midnight - MICROSECOND, processed_at=NOW),
        make_sale("pending", created_at=NOW),
    ]
    assert report("hourly_throughput", {SALES: sales}) == [
        (midnight, 2, 1, Decimal("0.51"))
    ]


def test_rate_history_audit_uses_point_in_time_rate(report):
    rate_changes = [
        ("10", YESTERDAY - DAY),
        ("51", YESTERDAY),
        ("15", YESTERDAY),
        ("30", NOW + DAY),
    ]
    rate_history = [
        {
            **make_pricing_rule(base_take_rate=rate),
            "history_id": history_id,
            "valid_from": valid_from,
        }
        for history_id, (rate, valid_from) in enumerate(rate_changes)
    ]
    sales = [
        make_sale("before", commission="10", created_at=YESTERDAY - MICROSECOND),
        make_sale("on_the_dot", commission="10", processed_at=NOW),
        make_sale("s1", commission="0"),
        make_sale("timeless", commission="14", created_at=None),
        make_sale("within_a_cent", commission="14.99"),
    ]
    tables = {
        SALES: sales,
        PRICING_RULES: [make_pricing_rule()],
        FINDINGS: [make_finding()],
    }
    assert report("rate_history_audit", {**tables, RATE_HISTORY: rate_history}) == [
        ("before", 10, 15, 0, 5, False, "rate_raised_since"),
        ("on_the_dot", 15, 15, 5, 5, False, "missed"),
        ("s1", 15, 15, 15, 15, True, "reported"),
        ("timeless", 15, 15, 1, 1, False, "pending"),
    ]


def test_summary_report_shows_stored_values_with_recency_flags(report):
    metrics = {"leakage_percentage": "8.3", "total_leakage_amount": "0"}
    summaries = [
        {"report_date": date(2025, 6, 23), **metrics},
        {"report_date": date(2025, 5, 30)},
    ]
    columns = ("leakage_pct", "total_leakage", "in_last_7_days", "in_last_30_days")
    assert report("stored_summary_report", {SUMMARIES: summaries}, *columns) == [
        (None, None, False, False),
        ("8.30%", "$0.00", True, True),
    ]
