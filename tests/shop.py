"""A minimal synthetic dataset with one row for each scenario that the jobs must handle."""

from datetime import date

from tests.rows import (
    DAY,
    NOW,
    YESTERDAY,
    make_discount_request,
    make_discount_rule,
    make_finding,
    payload,
    make_post,
    make_pricing_rule,
    make_sale,
    make_status_change,
    team,
    make_validation_request,
)
from tillwatch import tables

_LEAKAGE_FIELDS = {
    "has_leakage": True,
    "leakage_amount": "5",
    "processed_at": YESTERDAY,
}
_ZERO_COUNTS = {
    "total_transactions": 0,
    "transactions_with_leakage": 0,
    "total_findings": 0,
}

STORED_TABLES = {
    tables.PRICING_RULES: [
        make_pricing_rule(7, maximum_price="900", created_at=YESTERDAY)
    ],
    tables.DISCOUNT_RULES: [
        make_discount_rule("TENOFF", 1),
        make_discount_rule("TEST1", 2, current_uses=9),
    ],
    tables.SALES: [
        make_sale("clean"),
        make_sale("unpaid", commission="0"),
        make_sale("known", commission="0"),
        make_sale("coded", commission="13.5", net="76.5", discount_code="NOPE"),
        make_sale("audited", commission="10", **_LEAKAGE_FIELDS),
        make_sale("test_1", created_at=YESTERDAY - 2 * DAY, processed_at=YESTERDAY),
    ],
    tables.FINDINGS: [
        make_finding(1, transaction_id="audited", severity="high"),
        make_finding(
            2, "15", transaction_id="known", leakage_type="missing_commission"
        ),
        make_finding(
            3,
            transaction_id="test_1",
            status="investigating",
            assigned_to="li@team.example",
        ),
        make_finding(
            90_000, transaction_id="gone", status="recovered", created_at=NOW - 91 * DAY
        ),
    ],
    tables.SUMMARIES: [
        {"id": 1, "report_date": date(2025, 1, 1), **_ZERO_COUNTS},
        {"id": 2, "report_date": YESTERDAY.date(), **_ZERO_COUNTS},
    ],
    tables.RECOVERY_TEAM: team("li", "zoe"),
    tables.VALIDATION_REQUESTS: [
        make_validation_request(request_id, sale_id)
        for request_id, sale_id in enumerate(
            ["clean", "unpaid", "unpaid", "known", "nowhere", None]
        )
    ],
}

PENDING_INPUTS = {
    tables.POSTS: [
        make_post(1, payload("new", commission=0, net_to_seller=100)),
        make_post(
            2, [payload("clean"), payload("negative", commission=-1), payload("fine")]
        ),
        *[make_post(3, '{"id": "cut off')] * 2,
    ],
    tables.DISCOUNT_REQUESTS: [
        make_discount_request(2, transaction_id="coded", discount_code="LATER"),
        make_discount_request(1, transaction_id="coded", discount_code="NOPE"),
        make_discount_request(3, transaction_id="nowhere", discount_code="NOPE"),
        make_discount_request(4, "not json"),
    ],
    tables.PRICING_RULE_UPDATES: [
        {**make_pricing_rule(base_take_rate="20", minimum_price=None), "update_id": 2},
        {**make_pricing_rule(base_take_rate="18"), "update_id": 1},
        {**make_pricing_rule(base_take_rate="101"), "update_id": 3},
        {**make_pricing_rule(product_type="kit"), "update_id": 4},
    ],
    tables.DISCOUNT_RULE_UPDATES: [
        {**make_discount_rule("TEST1", current_uses=4), "update_id": 1},
        {**make_discount_rule("FRESH"), "update_id": 2},
        {**make_discount_rule(None, discount_type="gift"), "update_id": 3},
    ],
    tables.STATUS_CHANGES: [
        make_status_change(1, "recovering"),
        make_status_change(2, "investigating"),
        make_status_change(3, "recovered", finding_id=404),
    ],
}
