"""Test the commission audit against hand-calculated results."""

import json
from decimal import Decimal

import pytest

from tests.rows import DAY, NOW, create_df, collect_sorted, make_pricing_rule, make_sale
from tillwatch.operators import commission, legacy
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy, LeakageCheck
from tillwatch.tables import PRICING_RULES, SALES

RULES = [
    make_pricing_rule(1),
    make_pricing_rule(2, product_type="kit", base_take_rate="20", minimum_price=None),
    make_pricing_rule(3, category="closed", is_active=False),
    make_pricing_rule(4, category="undecided", is_active=None),
]

CLEAN = (None, None, None)
TRIAL = {"gross": "0", "commission": "0", "rate": "0", "is_free_trial": True}

# Each case is (sale overrides, expected audit result, expected legacy audit result).
CASES = {
    "right": ({}, CLEAN, CLEAN),
    "overcharged": ({"commission": "20", "rate": "20"}, CLEAN, CLEAN),
    "a cent short": ({"commission": "14.99"}, CLEAN, CLEAN),
    "two cents short": (
        {"commission": "14.98"},
        ("wrong_rate", "medium", "0.02"),
        (None, "low", "0.02"),
    ),
    "over a cent short before rounding": (
        {"gross": "100.01", "commission": "14.99"},
        ("wrong_rate", "medium", "0.01"),
        (None, "low", "0.01"),
    ),
    "nothing kept": (
        {"commission": "0", "rate": "0"},
        ("missing_commission", "critical", "15.00"),
        ("missing_commission", "critical", "15.00"),
    ),
    "low rate": (
        {"commission": "10", "rate": "10"},
        ("wrong_rate", "medium", "5.00"),
        ("wrong_rate", "medium", "5.00"),
    ),
    "miscalculated": (
        {"commission": "12"},
        ("wrong_rate", "medium", "3.00"),
        (None, "low", "3.00"),
    ),
    "no stated rate": (
        {"commission": "12", "rate": None},
        ("wrong_rate", "medium", "3.00"),
        ("wrong_rate", "medium", "3.00"),
    ),
    "loses exactly 50": (
        {"gross": "1000", "commission": "100", "rate": "10"},
        ("wrong_rate", "medium", "50.00"),
        ("wrong_rate", "medium", "50.00"),
    ),
    "loses over 50": (
        {"gross": "1000", "commission": "99.99", "rate": "10"},
        ("wrong_rate", "high", "50.01"),
        ("wrong_rate", "high", "50.01"),
    ),
    "at the minimum price": ({"gross": "50", "commission": "7.50"}, CLEAN, CLEAN),
    "underpriced": (
        {"gross": "30", "commission": "4.50"},
        ("underpriced", "medium", "0.00"),
        CLEAN,
    ),
    "underpriced and short": (
        {"gross": "30", "commission": "4"},
        ("wrong_rate", "medium", "0.50"),
        ("underpriced", "medium", "0.50"),
    ),
    "unpaid trial": (TRIAL, ("free_trial_unpaid", "medium", "0.00"), CLEAN),
    "paid trial": ({"is_free_trial": True}, CLEAN, CLEAN),
    "discounted": (
        {"commission": "13.50", "net": "76.50", "discount_code": "TENOFF"},
        CLEAN,
        (None, "low", "1.50"),
    ),
    "another product's rate": (
        {"product_type": "kit"},
        ("wrong_rate", "medium", "5.00"),
        CLEAN,
    ),
    "no rule": ({**TRIAL, "category": "Pottery"}, CLEAN, CLEAN),
    "inactive rule": ({"commission": "0", "category": "closed"}, CLEAN, CLEAN),
    "rule with a null flag": (
        {"commission": "0", "category": "undecided"},
        CLEAN,
        CLEAN,
    ),
}


def collect_audit_results(audited_df):
    rows = collect_sorted(
        audited_df, "id", "leakage_type", "severity", "CAST(leakage_amount AS string)"
    )
    return {row[0]: row[1:] for row in rows}


def run_audit(spark, sales, policy=DEFAULT_POLICY):
    rules_df = create_df(spark, PRICING_RULES, RULES)
    return commission.audit_commission(
        create_df(spark, SALES, sales), rules_df, NOW, policy
    )


@pytest.fixture(scope="module")
def cases():
    return [make_sale(name, **overrides) for name, (overrides, _, _) in CASES.items()]


def test_audit_returns_expected_results(spark, cases):
    assert collect_audit_results(run_audit(spark, cases)) == {
        name: case[1] for name, case in CASES.items()
    }


def test_legacy_audit_returns_expected_results(spark, cases):
    rules_df = create_df(spark, PRICING_RULES, RULES)
    audited_df = legacy.audit_commission(create_df(spark, SALES, cases), rules_df)
    assert collect_audit_results(audited_df) == {
        name: case[2] for name, case in CASES.items()
    }


def test_legacy_audit_marks_only_sales_with_leakage(spark):
    sales_df = create_df(
        spark, SALES, [make_sale("clean"), make_sale("short", commission="12")]
    )
    marked_df = legacy.mark_sales(sales_df, create_df(spark, PRICING_RULES, RULES), NOW)
    columns = (
        "id",
        "has_leakage",
        "leakage_amount",
        "expected_commission",
        "processed_at",
    )
    assert collect_sorted(marked_df, *columns) == [("short", True, 3, 15, NOW)]


def test_expected_amount_is_minimum_price_if_underpriced_and_null_for_trial(spark):
    audited_df = run_audit(
        spark, [make_sale("cheap", "30", "4.50"), make_sale("trial", **TRIAL)]
    )
    assert collect_sorted(audited_df, "id", "expected_amount", "actual_amount") == [
        ("cheap", 50, 30),
        ("trial", None, 0),
    ]


def test_miscalculation_description_includes_stated_and_effective_rates(spark):
    [(description,)] = collect_sorted(
        run_audit(spark, [make_sale(commission="12")]), "description"
    )
    assert "stated rate is 15.00%" in description
    assert "is 12.00%" in description


def test_evidence_includes_transaction_rules_and_calculation(spark):
    seller_id = 'a "quoted"\nseller 😀'
    edge_case_sale = make_sale(
        commission="8", net="72", rate=None, discount_code="X", seller_id=seller_id
    )
    [(evidence,)] = collect_sorted(
        commission.with_evidence(run_audit(spark, [edge_case_sale])), "evidence"
    )
    assert json.loads(evidence) == {
        "transaction": {
            "id": "s1",
            "seller_id": seller_id,
            "category": "pottery",
            "gross_amount": 100,
            "actual_commission": 8,
            "actual_rate": None,
        },
        "rules": {
            "category": "pottery",
            "expected_rate": 15,
            "minimum_price": 50,
            "maximum_price": None,
        },
        "calculation": {
            "expected": "80 × 15% = $12.00",
            "actual": "80 × null% = $8.00",
            "difference": "$4.00",
        },
    }


def test_policy_overrides_thresholds_and_exempts_sellers(spark):
    policy = AuditPolicy(
        tolerance=Decimal("0.05"),
        high_commission_loss=Decimal(0),
        exempt_sellers=("o'house",),
    )
    sales = [
        make_sale("tolerated", commission="14.95"),
        make_sale("tolerated but cheap", "30", "4.45"),
        make_sale("beyond", commission="14.94"),
        make_sale("exempt", commission="0", seller_id="o'house"),
    ]
    assert collect_audit_results(run_audit(spark, sales, policy)) == {
        "tolerated": CLEAN,
        "tolerated but cheap": ("underpriced", "medium", "0.00"),
        "beyond": ("wrong_rate", "high", "0.06"),
        "exempt": CLEAN,
    }


def test_trial_is_not_flagged_during_grace_period(spark):
    sales = [
        make_sale(str(age_days), **TRIAL, created_at=NOW - age_days * DAY)
        for age_days in (7, 8)
    ]
    assert collect_audit_results(
        run_audit(spark, sales, AuditPolicy(trial_grace_days=8))
    ) == {
        "7": CLEAN,
        "8": ("free_trial_unpaid", "medium", "0.00"),
    }


def test_built_in_checks_take_precedence_over_custom_checks(spark):
    large_sale_check = {
        "leakage_type": "large",
        "condition": "gross_amount >= 1000",
        "severity": "low",
        "amount": "gross_amount * 0.00125",
        "high_above": 2.0,
        "description": "{seller_id} sold for ${gross_amount}",
    }
    policy = AuditPolicy.from_json(json.dumps({"custom_checks": [large_sale_check]}))
    sales = [
        make_sale("a", "1000", "150"),
        make_sale("b", "2000", "300"),
        make_sale("c", "1000", "0"),
        make_sale("d"),
    ]
    assert collect_audit_results(run_audit(spark, sales, policy)) == {
        "a": ("large", "low", "1.25"),
        "b": ("large", "high", "2.50"),
        "c": ("missing_commission", "critical", "150.00"),
        "d": CLEAN,
    }


def test_rejects_invalid_policy_settings():
    with pytest.raises(ValueError, match="severity"):
        LeakageCheck("odd", "true", "urgent", "")
    with pytest.raises(ValueError, match="negative"):
        AuditPolicy(tolerance=Decimal(-1))
