"""Tests for the discount audit against hand-calculated cases."""

import json

import pytest

from tests.rows import (
    DAY,
    NOW,
    MICROSECOND,
    make_discount_rule,
    create_df,
    collect_sorted,
    make_pricing_rule,
    make_sale,
)
from tillwatch.operators import code_usage, discounts, legacy, marks
from tillwatch.tables import DISCOUNT_RULES, PRICING_RULES, SALES

RULES = [
    make_discount_rule("TENOFF"),
    make_discount_rule(
        "LAPSED", valid_until=NOW - 5 * DAY, is_active=False, discount_value="15"
    ),
    make_discount_rule("OFF", is_active=None),
    make_discount_rule(
        "FULL", discount_type="fixed_amount", max_uses=10, current_uses=10
    ),
    make_discount_rule(
        "OPEN", max_uses=None, valid_from=None, valid_until=None, minimum_purchase=None
    ),
    make_discount_rule("ENDED", valid_until=NOW - MICROSECOND),
]

EXPIRED = ("expired_code", "high", "0.00")
INVALID = ("invalid_code", "high", "0.00")
EXCEEDED_USES = ("exceeded_uses", "medium", "0.00")
BELOW_MINIMUM = ("below_minimum", "medium", "0.00")


def incorrect_amount_issue(severity, amount):
    return ("incorrect_discount_amount", severity, amount)


# Each case holds the sale overrides, the expected issues, and the legacy issues if they differ.
CASES = {
    "right": ({}, set()),
    "unknown": ({"discount_code": "tenoff"}, {INVALID}),
    "switched off": ({"discount_code": "OFF", "net": "0"}, {INVALID}),
    "switched off and lapsed": ({"discount_code": "LAPSED"}, {EXPIRED}, {INVALID}),
    "used up": ({"discount_code": "FULL"}, {EXCEEDED_USES}),
    "no bounds": ({"discount_code": "OPEN"}, set(), {EXPIRED, EXCEEDED_USES}),
    "at the start": ({"created_at": NOW - 30 * DAY}, set()),
    "at the end": ({"created_at": NOW + 30 * DAY}, set()),
    "before the start": (
        {"created_at": NOW - 30 * DAY - MICROSECOND},
        {EXPIRED},
        set(),
    ),
    "ended since the sale": ({"discount_code": "ENDED"}, set(), {EXPIRED}),
    "no time of its own": ({"discount_code": "ENDED", "created_at": None}, {EXPIRED}),
    "at the minimum": ({"gross": "50", "commission": "5", "net": "40"}, set()),
    "below the minimum": (
        {"gross": "30", "commission": "3.82", "net": "23.18"},
        {BELOW_MINIMUM},
    ),
    "a cent too much": ({"net": "76.49"}, set()),
    "five too much": (
        {"commission": "12.75", "net": "72.25"},
        {incorrect_amount_issue("medium", "5.00")},
    ),
    "ten too much": ({"net": "66.50"}, {incorrect_amount_issue("medium", "10.00")}),
    "over ten too much": ({"net": "66.49"}, {incorrect_amount_issue("high", "10.01")}),
    "too little": ({"net": "86.50"}, {incorrect_amount_issue("medium", "0.00")}),
    "everything at once": (
        {
            "discount_code": "FULL",
            "gross": "40",
            "net": "1.50",
            "created_at": NOW + 31 * DAY,
        },
        {
            EXPIRED,
            EXCEEDED_USES,
            BELOW_MINIMUM,
            incorrect_amount_issue("high", "15.00"),
        },
        {EXCEEDED_USES, BELOW_MINIMUM, incorrect_amount_issue("high", "15.00")},
    ),
}


def discounted(name, **overrides):
    return make_sale(
        name,
        **{"commission": "13.5", "net": "76.5", "discount_code": "TENOFF", **overrides}
    )


def issues(findings_df):
    issues_by_case = {name: set() for name in CASES}
    amount_expr = "CAST(leakage_amount AS string)"
    for row in collect_sorted(
        findings_df, "transaction_id", "leakage_type", "severity", amount_expr
    ):
        issues_by_case[row[0]].add(row[1:])
    return issues_by_case


@pytest.fixture(scope="module")
def rules(spark):
    return create_df(spark, DISCOUNT_RULES, RULES)


@pytest.fixture(scope="module")
def uses(spark):
    sales = [discounted(name, **case[0]) for name, case in CASES.items()]
    return discounts.get_code_uses(
        create_df(spark, SALES, [*sales, make_sale("without a code")]), NOW
    )


def test_detects_expected_issues(uses, rules):
    actual = issues(discounts.discount_findings(uses, rules))
    assert actual == {name: case[1] for name, case in CASES.items()}


def test_legacy_logic_detects_expected_issues(uses, rules):
    actual = issues(legacy.discount_findings(uses, rules, NOW))
    assert actual == {name: case[-1] for name, case in CASES.items()}


def test_evaluation_lists_issues_in_check_order(uses, rules):
    selected_df = uses.filter("id IN ('right', 'everything at once')")
    results_df = discounts.evaluate_discounts(selected_df, rules)
    assert collect_sorted(results_df, "issues", "issue_count", "issue_amount") == [
        ("", 0, 0),
        ("expired_code,exceeded_uses,below_minimum,incorrect_discount_amount", 4, 15),
    ]


def test_evidence_contains_discount_code_and_issue(uses, rules):
    finding = discounts.discount_findings(
        uses.filter("id = 'five too much'"), rules
    ).first()
    assert (finding.expected_amount, finding.actual_amount) == (0, 0)
    assert "$10.00" in finding.description and "$15.00" in finding.description
    assert json.loads(finding.evidence) == {
        "discount_code": "TENOFF",
        "issue": {
            "type": "incorrect_discount_amount",
            "severity": "medium",
            "description": finding.description,
            "leakage_amount": 5,
        },
    }


def test_running_count_flags_sales_over_usage_limit(spark):
    rules_df = create_df(
        spark, DISCOUNT_RULES, [make_discount_rule(max_uses=5, current_uses=3)]
    )
    timestamps = {"a": None, "b": NOW, "c": NOW, "d": NOW - DAY}
    sales_df = create_df(
        spark,
        SALES,
        [discounted(name, created_at=ts) for name, ts in timestamps.items()],
    )
    findings_df = code_usage.findings_by_running_usage(sales_df, rules_df, NOW)
    assert collect_sorted(
        findings_df, "use_number", "transaction_id", "leakage_type"
    ) == [
        (3, "c", "exceeded_uses"),
        (4, "a", "exceeded_uses"),
    ]


def test_mark_sales_aggregates_commission_and_discount_findings(spark, rules):
    sales = [
        discounted("both", commission="0", net="80"),
        make_sale("clean"),
        discounted("no loss", discount_code="FULL"),
        make_sale("no rule", category="other"),
    ]
    pricing_df = create_df(spark, PRICING_RULES, [make_pricing_rule()])
    marked_df = marks.mark_sales(create_df(spark, SALES, sales), pricing_df, rules, NOW)
    columns = (
        "id",
        "finding_count",
        "has_leakage",
        "leakage_amount",
        "expected_commission",
    )
    assert collect_sorted(marked_df, *columns) == [
        ("both", 2, True, 22, 12),
        ("clean", 0, False, 0, 15),
        ("no loss", 1, True, 0, 13.5),
        ("no rule", 0, False, 0, None),
    ]
