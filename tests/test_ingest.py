"""Tests for parsing posts, requests and exports. All malformed input here is synthetic."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.rows import (
    NOW,
    MICROSECOND,
    YESTERDAY,
    make_discount_request,
    create_df,
    collect_sorted,
    payload,
    make_post,
    make_sale,
)
from tillwatch.operators import ingest
from tillwatch.sources.exports import read_export
from tillwatch.tables import DISCOUNT_REQUESTS, POSTS, SALES


def parsed(spark, bodies, *columns):
    posts_df = create_df(
        spark, POSTS, [make_post(post_id, body) for post_id, body in enumerate(bodies)]
    )
    return collect_sorted(ingest.parse_posts(posts_df), "post_id", *columns)


def test_rounds_amounts_from_raw_digits(spark):
    expected = {
        "7": "7.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        f"1.004{'9' * 60}": "1.00",
        "1.0049999999999999999e0": "1.00",
        f"1005{'0' * 50}e-53": "1.01",
        f'"{"0" * 60}1.005"': "1.01",
        "1e-999999999": "0.00",
        "0e400": "0.00",
        "9" * 1001: None,
        "1.5e2": "150.00",
        "1e-9": "0.00",
        '"2.675"': "2.68",
        '"\\u0031"': "1.00",
        "99999999.994": "99999999.99",
        **dict.fromkeys(["99999999.995", "1e400", "true", "null", "[1]", "{}"]),
        **dict.fromkeys(['"12,50"', '"$40"', '"1e2"', '" 1"', '"1\\n"', '""', '"NaN"']),
    }
    bodies = [f'{{"amount": {raw_amount}}}' for raw_amount in expected]
    actual = [
        amount for _, amount in parsed(spark, bodies, "CAST(gross_amount AS string)")
    ]
    assert dict(zip(expected, actual)) == expected


def test_body_must_be_json_object_or_array_of_objects(spark):
    bodies = [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "<html>",
            "[1]",
            "[null]",
            "[{}, 2]",
            "[[{}]]",
        ],
        *[
            '{"id": "a"',
            '[{"id": "a"}',
            '{"id": "a",}',
            "{'id': 'a'}",
            '{"amount": NaN}',
        ],
        *[
            "{} x",
            "{}{}",
            "{},{}",
            "[],[]",
            "{}]",
            "[]]}",
            "{1: 2}",
            '{"id": 01}',
            '[{}, ""]',
        ],
        *['[{"id": "a"}]],"x":[1', '[{}],[{"_seal": "guess"}]],"x":[1', '{}]],"x":[[1'],
    ]
    assert parsed(spark, bodies, "item_index", "id", "violations") == [
        (post_id, 0, None, "unreadable") for post_id in range(len(bodies))
    ]


def test_parser_matches_stdlib_json_on_fuzzed_bodies(spark):
    def mutate(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \n.-e05'])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        return text

    def parse_amount(item):
        amount = item.get("amount")
        is_valid = isinstance(amount, Decimal) and abs(amount) < Decimal("99999999.995")
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP) if is_valid else None

    def parse_with_stdlib(post_id, body):
        try:
            value = json.loads(body, parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            value = None
        items = value if isinstance(value, list) else [value]
        if not all(isinstance(item, dict) for item in items):
            return [(post_id, 0, False, None)]
        return [
            (post_id, index, True, parse_amount(item))
            for index, item in enumerate(items)
        ]

    rng = Random(9)
    valid_body = (
        '{"id":"a\\u00e9","amount":12.345,"more":{"x":[1,null]},"is_free_trial":true}'
    )
    bodies = [
        mutate(rng.choice([valid_body, f"[{valid_body},{{}}]"])) for _ in range(20_000)
    ]
    expected = [
        row
        for post_id, body in enumerate(bodies)
        for row in parse_with_stdlib(post_id, body)
    ]
    assert parsed(spark, bodies, "item_index", "readable", "gross_amount") == expected


def test_explodes_array_into_one_payload_per_element(spark):
    bodies = ["[]", f"\n {json.dumps([payload('a'), {}, payload('a')], indent=2)}\n"]
    assert parsed(spark, bodies, "item_index", "id") == [
        (1, 0, "a"),
        (1, 1, None),
        (1, 2, "a"),
    ]


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    body = '{"id": "first", "amount": 1, "id": " 😀 ", "amount": 2, "ID": "x", "more": {"id": "y"}}'
    assert parsed(spark, [body, '{"id": 17}'], "id", "gross_amount") == [
        (0, " 😀 ", 2),
        (1, "17", None),
    ]


def test_string_fields_preserve_raw_json_values(spark):
    raw_values = ["1.10", "1.1", "1e3", "-0", "true", '{"a":[1.50,null]}']
    actual = parsed(
        spark,
        [f'{{"id": {value}, "discount_code": null}}' for value in raw_values],
        "id",
    )
    assert [value for _, value in actual] == raw_values
    body = {"id": 'a: 1, "b": null}', "buyer_id": None}
    assert parsed(spark, [body], "id", "buyer_id") == [(0, body["id"], None)]


def test_pathological_payload_does_not_affect_others_in_same_post(spark):
    pathological_fields = [
        '"amount": {"a": 1, "a": 2}',
        f'"amount": {"7" * 1001}',
        f'"more": {"[" * 1100}{"]" * 1100}',
        f'"buyer_id": "{"x" * 20_100_000}"',
    ]
    bodies = [
        f'[{json.dumps(payload("good"))}, {{"id": "bad", {field}}}]'
        for field in pathological_fields
    ]
    assert parsed(spark, bodies, "id", "gross_amount") == [
        row
        for post_id in range(4)
        for row in [(post_id, "bad", None), (post_id, "good", 100)]
    ]


def test_empty_code_becomes_null_and_trial_flag_requires_boolean_true(spark):
    bodies = [
        payload(discount_code="", is_free_trial=flag)
        for flag in (True, "true", 1, None)
    ]
    actual = parsed(spark, bodies, "discount_code", "is_free_trial")
    assert actual == [
        (0, None, True),
        (1, None, False),
        (2, None, False),
        (3, None, False),
    ]


def test_reports_all_constraint_violations_per_payload(spark):
    cases = [
        (payload(seller_id="", commission_rate=None), ""),
        (payload("😀" * 100, net_to_seller=86), ""),
        (payload(net_to_seller=86.01), "amounts_inconsistent"),
        (payload(discount_code="x" * 51), "too_long"),
        (payload(amount="n/a"), "missing_field"),
        (
            payload("x" * 101, buyer_id=None, amount=-1, commission_rate=100.01),
            "missing_field,too_long,negative_amount,rate_out_of_range,amounts_inconsistent",
        ),
    ]
    actual = parsed(spark, [body for body, _ in cases], "violations")
    assert [violations for _, violations in actual] == [
        expected for _, expected in cases
    ]


def test_deduplication_keeps_first_valid_payload_and_reports_duplicates(spark):
    posts = [
        make_post(9, payload("a", amount=-1), at=YESTERDAY - 2 * MICROSECOND),
        make_post(
            8,
            [payload("a", buyer_id="first"), payload("a")],
            at=YESTERDAY - MICROSECOND,
        ),
        make_post(1, payload("a", buyer_id="first", amount="100.00")),
        make_post(1, payload("a", buyer_id="first", amount="100.00")),
        make_post(2, payload("stored")),
    ]
    posts = create_df(spark, POSTS, posts)
    deduplicated_df = ingest.deduplicate_payloads(ingest.parse_posts(posts)).filter(
        "id = 'a'"
    )
    assert collect_sorted(deduplicated_df, "buyer_id", "created_at") == [
        ("first", YESTERDAY - MICROSECOND)
    ]
    sales_df = create_df(spark, SALES, [make_sale("stored", is_free_trial=None)])
    assert collect_sorted(ingest.find_duplicate_payloads(posts, sales_df)) == [
        (1, 0, "a", "repeated", False),
        (2, 0, "stored", "already_stored", False),
        (8, 1, "a", "repeated", True),
    ]


def test_discount_request_must_be_object_with_transaction_id_and_code(spark):
    requests = [
        make_discount_request(1, gross_amount="junk"),
        make_discount_request(2, discount_code=""),
        make_discount_request(3, transaction_id=None),
        make_discount_request(
            4, '[{"transaction_id": "s1", "discount_code": "TENOFF"}]'
        ),
    ]
    parsed_df = ingest.parse_discount_requests(
        create_df(spark, DISCOUNT_REQUESTS, requests * 2)
    )
    assert collect_sorted(parsed_df, "request_id", "violations") == [
        (1, ""),
        (2, "missing_field"),
        (3, "missing_field"),
        (4, "unreadable"),
    ]


def test_read_export_applies_defaults_only_to_missing_columns(spark, tmp_path):
    base_fields = {column: make_sale(net="85")[column] for column in SALES.columns[:9]}
    records = [
        {**base_fields, "id": "absent"},
        {**base_fields, "id": "null", "is_free_trial": None, "created_at": None},
        {
            **base_fields,
            "id": "sent",
            "is_free_trial": True,
            "created_at": "2025-01-02T03:04:05.000006",
        },
        {**base_fields, "id": "typo", "created_at": "soon"},
    ]
    (tmp_path / "sales.json").write_text(
        "\n".join([*map(json.dumps, records), "", '{"id": "cut'])
    )
    export_df = read_export(spark, str(tmp_path), NOW)
    assert collect_sorted(
        export_df, "id", "is_free_trial", "created_at", "violations"
    ) == [
        (None, None, None, "unreadable"),
        ("absent", False, NOW, ""),
        ("null", None, None, ""),
        ("sent", True, datetime(2025, 1, 2, 3, 4, 5, 6), ""),
        ("typo", False, None, "wrong_type"),
    ]


def test_mapped_source_is_validated_against_sales_constraints(spark):
    mapping = {
        **dict.fromkeys(
            ["id", "seller_id", "buyer_id", "category", "product_type"], "id"
        ),
        **dict.fromkeys(["gross_amount", "net_to_seller"], "id * 100000000 + 0.5"),
        "commission_amount": "0",
    }
    mapped_df = ingest.map_source_to_sales(spark.range(2), mapping, NOW)
    assert collect_sorted(
        mapped_df, "id", "gross_amount", "created_at", "violations"
    ) == [
        ("0", Decimal("0.50"), NOW, ""),
        ("1", None, NOW, "missing_field,wrong_type"),
    ]
    with pytest.raises(ValueError, match="no column price"):
        ingest.map_source_to_sales(spark.range(2), {"price": "id"}, NOW)
