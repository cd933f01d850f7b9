"""Tests for the SQL expression helpers."""

import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillwatch.functions.expressions import like_any, quoted
from tillwatch.functions.json_text import pretty_print_json
from tillwatch.functions.money import format_dollars, percent_of, ratio, short_number
from tillwatch.functions.text import render_template
from tillwatch.functions.times import (
    DateRange,
    micros_between,
    start_of_hour,
    timestamp_literal,
)


def values(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_quoted_strings_round_trip(spark):
    strings = [
        "",
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "\\%_",
        "'; --",
        "😀",
    ]
    assert values(spark, *map(quoted, strings)) == strings


def test_like_any_underscore_matches_any_single_character(spark):
    ids = ["test_1", "testimonial", "test\n", "test😀", "test", "TEST_1", " test_1"]
    matches = values(spark, *(like_any(quoted(text), ["test_%"]) for text in ids))
    assert matches == [True, True, True, True, False, False, False]


def test_like_any_rejects_string_as_pattern_list():
    with pytest.raises(TypeError):
        like_any("id", "test_%")


def test_ratio_rounds_half_up_without_double_rounding(spark):
    cases = [(1, 8), (-1, 8), (1, -8), (2, 3), (1249999999999999, 10**16), (125, 1000)]
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in cases
    ]
    assert (
        values(spark, *(ratio(str(a), str(b), 2, "decimal(5,2)") for a, b in cases))
        == expected
    )
    assert values(spark, ratio("1", "id", 2, "decimal(5,2)")) == [None]


def test_percent_of_preserves_precision(spark):
    assert values(spark, percent_of("99.99", "99999999.99")) == [
        Decimal("99989999.990001")
    ]


def test_formats_numbers_without_separators_or_exponents(spark):
    numbers = ["100.00", "12.50", "0.00", "1000000.05"]
    assert values(spark, *map(short_number, numbers)) == [
        "100",
        "12.5",
        "0",
        "1000000.05",
    ]
    assert values(spark, format_dollars("1234.495"), format_dollars("0")) == [
        "$1234.50",
        "$0.00",
    ]


def test_template_renders_expressions_named_values_and_nulls(spark):
    template_expr = render_template(
        "${1.5 + 1} isn't {other} or {NULL}", other="upper('a')"
    )
    assert values(spark, template_expr) == ["$2.5 isn't A or null"]


def test_timestamp_helpers_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = timestamp_literal(datetime(2025, 3, 9, 2, 30, 0, 1))
    midnight = timestamp_literal(
        datetime(2025, 3, 9, 1, tzinfo=timezone(timedelta(hours=1)))
    )
    assert values(
        spark, start_of_hour(dst_gap_time), micros_between(midnight, dst_gap_time)
    ) == [
        datetime(2025, 3, 9, 2),
        9_000_000_001,
    ]


def test_date_range_includes_midnight_and_excludes_next_midnight(spark):
    midnight = datetime(2025, 6, 29)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        midnight - microsecond,
        midnight,
        datetime(2025, 6, 30) - microsecond,
        datetime(2025, 6, 30),
    ]
    yesterday = DateRange.before(datetime(2025, 6, 30, 9))
    in_range = values(
        spark, *(yesterday.contain(timestamp_literal(ts)) for ts in timestamps)
    )
    assert in_range == [False, True, True, False]


def test_pretty_print_indents_valid_json(spark):
    documents = [
        {"z": [1, {"a": 'x,"y":{[\\'}], "empty": {}, "none": [], "n": None},
        "é" * 50_000,
        [{"n": number} for number in range(5_000)],
    ]
    json_strings = [
        json.dumps(document, separators=(",", ":")) for document in documents
    ]
    formatted = values(
        spark, *(pretty_print_json(quoted(text)) for text in json_strings)
    )
    assert formatted == [json.dumps(document, indent=2) for document in documents]


def test_pretty_print_preserves_numeric_literals(spark):
    assert values(spark, pretty_print_json(quoted("[1.50]"))) == ["[\n  1.50\n]"]


def test_pretty_print_leaves_invalid_json_unchanged(spark):
    # These inputs are intentionally malformed.
    inputs = ['{"a":1', '{"a":1} x', "{'a':1}", '{"a":1},{"b":2}', "", None]
    assert (
        values(spark, *(pretty_print_json(quoted(text)) for text in inputs)) == inputs
    )
