"""Generate small edge-case tables: nulls, ties, boundary values, duplicates and adversarial text.

All data is synthetic, and the malformed request bodies are intentional.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import DAY, NOW, MICROSECOND, team
from tillwatch import tables
from tillwatch.sources.orders import CUSTOMERS, ORDER_LINES, ORDERS
from tillwatch.vocabulary import COMMISSION_TYPES, DISCOUNT_TYPES, SEVERITIES, STATUSES

USER_IDS = [
    "ann",
    "Ann",
    "ann ",
    "",
    "é",
    "é",
    "😀",
    "～",
    "slr_sandbox",
    "slr_showroom",
]
CATEGORIES = ["pottery", "pottery", "Pottery", 'it\'s "odd" \\ ${x} <&>', "", "unruled"]
PRODUCTS = ["lesson", "lesson", "kit", "😀" * 50]
DISCOUNT_CODES = [
    "TENOFF",
    "TENOFF",
    "tenoff",
    "TEST",
    "TEST_1",
    "test2",
    "ÉTÉ",
    "",
    "A'B",
    "C",
    "D",
    "E",
]
ID_PREFIXES = [
    "s",
    "s",
    "s",
    "test_",
    "testimonial",
    "sample_",
    "TEST_",
    "assign\n",
    "é/<",
    "😀",
]
TIMESTAMPS = [
    NOW,
    NOW + MICROSECOND,
    NOW - DAY,
    NOW - DAY - MICROSECOND,
    NOW - 7 * DAY,
    NOW - 7 * DAY - MICROSECOND,
    NOW - 90 * DAY,
    NOW - 90 * DAY - MICROSECOND,
    datetime(2025, 6, 30),
    datetime(2025, 6, 30) - MICROSECOND,
    datetime(2025, 6, 29),
    datetime(2025, 5, 31),
    datetime(2025, 3, 9, 2, 30),
]
PRICES = [
    "0",
    "0",
    "0.01",
    "33.33",
    "49.99",
    "50",
    "100",
    "100",
    "333.40",
    "1000",
    "99999999.99",
]
LEAKAGE_AMOUNTS = [
    "0",
    "-5",
    "0.01",
    "10",
    "10.01",
    "25",
    "50",
    "50.01",
    "100",
    "99999999.99",
]
TEXTS = [None, "", "plain", '<b>R&D</b>\n"quoted" \\', "long " * 2500]
EVIDENCE = [None, '{"a":[1.50,{"b":"<,:]>"}],"c":{}}', '{"cut":', "7", "not json"]
NUMBERS = [
    *[
        "0",
        "15",
        "13.5",
        "76.50",
        "85",
        "100",
        "100",
        "1.005",
        "1.00499999999999999999",
        "1.5e1",
    ],
    *["-0.004", "-1", "99999999.994", "99999999.995", "1e12", "null", "true", "[]"],
    *['"15"', '"13.505"', '"12,50"', '"$40"', '"1e2"', '""'],
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    '"ping"',
    "[]",
    "{}",
    "[1]",
    "[{},null]",
    '{"id":"s1"',
    "{} x",
]


def generate_edge_case_tables(seed):
    """Generate all input tables, guaranteeing only that each satisfies its own constraints."""
    rng = Random(seed)
    sales = _sales(rng)
    sale_ids = [sale["id"] for sale in sales] + ["gone", "sample_gone", " s1"]
    return {
        tables.SALES: sales,
        tables.PRICING_RULES: _random_pricing_rules(rng),
        tables.DISCOUNT_RULES: _random_discount_rules(rng),
        tables.FINDINGS: _findings(rng, sale_ids),
        tables.SUMMARIES: _random_summaries(rng),
        tables.RECOVERY_TEAM: team("o'hara", "li", "zoë"),
        tables.POSTS: _random_event_log(
            rng, "post_id", 150, lambda: {"body": _random_post_body(rng, sale_ids)}
        ),
        tables.DISCOUNT_REQUESTS: _random_event_log(
            rng,
            "request_id",
            150,
            lambda: {"body": _random_request_body(rng, sale_ids[-30:])},
        ),
        tables.VALIDATION_REQUESTS: _random_event_log(
            rng,
            "request_id",
            150,
            lambda: {"transaction_id": rng.choice([None, *sale_ids])},
        ),
        tables.STATUS_CHANGES: _random_event_log(
            rng, "change_id", 400, lambda: _random_status_change(rng)
        ),
        tables.PRICING_RULE_UPDATES: _random_pricing_edits(rng),
        tables.DISCOUNT_RULE_UPDATES: _random_discount_edits(rng),
        **_random_order_tables(rng),
        tables.RATE_HISTORY: _random_rate_history(rng),
        tables.PARTNER_SALES: [
            {**sale, "sale_id": index} for index, sale in enumerate(sales)
        ],
    }


def _choice_or_none(rng, values):
    return rng.choice([None, *values])


def _sales(rng):
    ids = [
        "test",
        "sample",
        "",
        *(f"{rng.choice(ID_PREFIXES)}{index}" for index in range(300)),
    ]
    return [_random_sale(rng, sale_id) for sale_id in ids]


def _random_sale(rng, sale_id):
    gross = Decimal(rng.choice(PRICES))
    paid = round(gross * Decimal(rng.choice(["1", "1", "0.9", "0.5"])), 2)
    commission = round(
        paid * Decimal(rng.choice(["0", "0.1", "0.15", "0.15", "0.1499"])), 2
    )
    overpayment = (
        Decimal(rng.choice(["0", "0", "0", "0.01", "1"])) if gross < 10_000 else 0
    )
    return {
        "id": sale_id,
        "seller_id": rng.choice(USER_IDS),
        "buyer_id": rng.choice(USER_IDS),
        "category": rng.choice(CATEGORIES),
        "product_type": rng.choice(PRODUCTS),
        "gross_amount": gross,
        "commission_amount": commission,
        "commission_rate": _choice_or_none(rng, ["0", "12.5", "15", "100"]),
        "net_to_seller": paid - commission + overpayment,
        "discount_code": rng.choice([None, rng.choice([*DISCOUNT_CODES, "UNKNOWN"])]),
        "is_free_trial": _choice_or_none(rng, [True, False]),
        "has_leakage": _choice_or_none(rng, [True, False]),
        "leakage_amount": _choice_or_none(rng, LEAKAGE_AMOUNTS),
        "created_at": _choice_or_none(rng, TIMESTAMPS),
        "processed_at": rng.choice([None, rng.choice(TIMESTAMPS)]),
    }


def _random_rate_history(rng):
    return [
        {
            "history_id": history_id,
            "category": rng.choice(CATEGORIES),
            "product_type": rng.choice(PRODUCTS),
            "valid_from": rng.choice(TIMESTAMPS),
            **_random_pricing_terms(rng),
        }
        for history_id in range(90)
    ]


def _random_pricing_terms(rng):
    return {
        "base_take_rate": rng.choice(["0", "12.5", "15", "15", "15", "100"]),
        "minimum_price": _choice_or_none(rng, ["0", "50"]),
        "is_active": _choice_or_none(rng, [True, True, True, False]),
    }


def _random_pricing_rules(rng):
    rule_keys = sorted(
        {(category, product) for category in CATEGORIES[:-1] for product in PRODUCTS}
    )
    rng.shuffle(rule_keys)
    return [
        {
            "id": 100 - index,
            "category": category,
            "product_type": product,
            "maximum_price": _choice_or_none(rng, ["100", "500"]),
            "created_at": _choice_or_none(rng, TIMESTAMPS),
            "updated_at": _choice_or_none(rng, TIMESTAMPS),
            **_random_pricing_terms(rng),
        }
        for index, (category, product) in enumerate(rule_keys)
    ]


def _random_pricing_edits(rng):
    return [
        {
            "update_id": update_id,
            "category": _choice_or_none(rng, [*CATEGORIES, "unsold", "x" * 101]),
            "product_type": _choice_or_none(rng, [*PRODUCTS, "😀" * 51]),
            **_random_pricing_terms(rng),
            **rng.choice(
                [
                    {},
                    {},
                    {},
                    {"base_take_rate": _choice_or_none(rng, ["-0.01", "100.01"])},
                ]
            ),
        }
        for update_id in rng.sample(range(-20, 60), 40)
    ]


def _random_discount_terms(rng):
    return {
        "discount_type": rng.choice(["percentage", "fixed_amount"]),
        "discount_value": rng.choice(["0", "10", "10", "33.33", "100"]),
        "minimum_purchase": _choice_or_none(rng, ["0", "50"]),
        "max_uses": _choice_or_none(rng, [0, 8, 16, 2**31 - 1]),
        "current_uses": _choice_or_none(rng, [-1, 1, 8, 2**31 - 1]),
        "valid_from": _choice_or_none(rng, [NOW - 90 * DAY, NOW - DAY]),
        "valid_until": _choice_or_none(rng, [NOW, NOW - DAY, datetime(9999, 12, 31)]),
        "is_active": _choice_or_none(rng, [True, True, True, False]),
    }


def _random_discount_rules(rng):
    return [
        {
            "id": index,
            "code": code,
            "created_at": _choice_or_none(rng, TIMESTAMPS),
            **_random_discount_terms(rng),
        }
        for index, code in enumerate(sorted(set(DISCOUNT_CODES)))
    ]


def _random_discount_edits(rng):
    invalid_overrides = [
        {"discount_type": None},
        {"discount_type": "Fixed"},
        {"discount_value": "-1"},
    ]
    return [
        {
            "update_id": update_id,
            "code": _choice_or_none(rng, [*DISCOUNT_CODES[:6], "NEW", "x" * 51]),
            **_random_discount_terms(rng),
            **rng.choice(
                [{}, {}, {}, {"discount_value": "100.01"}, *invalid_overrides]
            ),
        }
        for update_id in rng.sample(range(100), 40)
    ]


def _findings(rng, sale_ids):
    leakage_types = [
        *COMMISSION_TYPES,
        *DISCOUNT_TYPES,
        "",
        "unknown",
        "Wrong_Rate",
        "<i>",
    ]
    return [
        {
            "id": finding_id,
            "transaction_id": rng.choice(
                rng.choice([sale_ids, sale_ids, sale_ids[-8:]])
            ),
            "leakage_type": rng.choice(leakage_types),
            "severity": rng.choice(SEVERITIES),
            "leakage_amount": rng.choice(LEAKAGE_AMOUNTS),
            "description": rng.choice(TEXTS),
            "evidence": rng.choice(EVIDENCE),
            "status": _choice_or_none(rng, ["detected", *STATUSES]),
            "assigned_to": _choice_or_none(
                rng, ["li@team.example", "Li@team.example", ""]
            ),
            "assigned_at": _choice_or_none(rng, TIMESTAMPS),
            "resolved_at": _choice_or_none(rng, TIMESTAMPS),
            "resolution_notes": _choice_or_none(rng, ["earlier notes"]),
            "created_at": _choice_or_none(rng, [*TIMESTAMPS, datetime(2025, 6, 25, 8)]),
        }
        for finding_id in rng.sample(range(-5, 445), 400)
    ]


def _random_summaries(rng):
    report_dates = [
        date(2025, 1, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 6, 29),
    ]
    return [
        {
            "id": 10 - index,
            "report_date": report_date,
            "total_transactions": 9,
            "transactions_with_leakage": 1,
            "total_findings": 2,
            "total_leakage_amount": _choice_or_none(rng, LEAKAGE_AMOUNTS),
            "top_leakage_seller": "stale",
        }
        for index, report_date in enumerate(
            [*report_dates, NOW.date() + timedelta(days=5)]
        )
    ]


def _random_event_log(rng, id_column, n_events, make_fields):
    rows = []
    for event_id in rng.sample(range(n_events), n_events):
        timestamp = rng.choice(TIMESTAMPS)
        rows.append(
            {
                id_column: event_id,
                "received_at": timestamp,
                "changed_at": timestamp,
                **make_fields(),
            }
        )
    return rows + rng.sample(rows, n_events // 5)


def _random_json_object(rng, text_fields, numeric_fields):
    """Build JSON with shuffled fields, omitting a few and replacing some numbers with edge cases."""
    fields = {
        name: json.dumps(value, ensure_ascii=rng.random() < 0.5)
        for name, value in text_fields
    }
    for name, default in numeric_fields:
        fields[name] = rng.choice(NUMBERS) if rng.random() < 0.15 else default
    included_names = [
        name for name in rng.sample(sorted(fields), len(fields)) if rng.random() > 0.01
    ]
    return (
        " {" + ",\n".join(f'"{name}": {fields[name]}' for name in included_names) + "}"
    )


def _random_post_body(rng, sale_ids):
    def make_payload():
        text_fields = [
            (
                "id",
                rng.choice([rng.choice(sale_ids), *[f"new{rng.randrange(150)}"] * 5]),
            ),
            ("seller_id", rng.choice([*USER_IDS, "😀" * 100, "x" * 101])),
            ("buyer_id", _choice_or_none(rng, USER_IDS)),
            ("category", rng.choice(CATEGORIES)),
            ("product_type", rng.choice(PRODUCTS)),
            ("discount_code", rng.choice([None, rng.choice(DISCOUNT_CODES)])),
            ("is_free_trial", rng.choice([True, False, None, "true", 1])),
            ("ID", {"id": "nested"}),
        ]
        numeric_fields = [
            ("amount", rng.choice(["100", "1000"])),
            ("commission", rng.choice(["0", "13.5", "15"])),
            ("commission_rate", rng.choice(["10", "15", "15", "15", "100.005"])),
            ("net_to_seller", rng.choice(["76.5", "85", "86", "86.01"])),
        ]
        return _random_json_object(rng, text_fields, numeric_fields)

    batch_body = (
        "[" + ",".join(make_payload() for _ in range(rng.randrange(1, 6))) + "]"
    )
    return rng.choice(
        [
            make_payload(),
            make_payload(),
            make_payload(),
            batch_body,
            rng.choice(MALFORMED_BODIES),
        ]
    )


def _random_request_body(rng, sale_ids):
    text_fields = [
        ("transaction_id", _choice_or_none(rng, sale_ids)),
        ("discount_code", _choice_or_none(rng, DISCOUNT_CODES)),
    ]
    numeric_fields = [
        ("gross_amount", "100"),
        ("commission_amount", "13.5"),
        ("net_to_seller", "76.5"),
    ]
    body = _random_json_object(rng, text_fields, numeric_fields)
    return rng.choice([body] * 8 + [f"[{body}]", rng.choice(MALFORMED_BODIES)])


def _random_status_change(rng):
    return {
        "finding_id": _choice_or_none(rng, [*range(30), 999]),
        "new_status": _choice_or_none(
            rng, [*STATUSES, "investigating", "recovering", "RECOVERED"]
        ),
        "notes": rng.choice(TEXTS),
    }


def _random_order_tables(rng):
    prices = [
        100.0,
        100.0,
        0.0,
        1.005,
        2.675,
        -3.0,
        9e7,
        1e8,
        float("nan"),
        float("inf"),
    ]
    order_lines = [
        {
            "l_orderkey": rng.randrange(30),
            "l_suppkey": _choice_or_none(rng, [1, 2, 3]),
            "l_extendedprice": _choice_or_none(rng, prices),
            "l_tax": _choice_or_none(rng, [0.0, 0.03, 0.035, 0.04, 0.08, 1.5]),
        }
        for _ in range(250)
    ]
    segments = ["RETAIL", " retail", "", None, "x" * 101]
    return {
        ORDER_LINES: order_lines + order_lines[:20],
        ORDERS: [
            {"o_orderkey": key, "o_custkey": _choice_or_none(rng, range(6))}
            for key in range(27)
        ],
        CUSTOMERS: [
            {"c_custkey": key, "c_mktsegment": segment}
            for key, segment in enumerate(segments)
        ],
    }
