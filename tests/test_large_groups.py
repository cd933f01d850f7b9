"""Tests for the operators that handle skewed groups, against simple reference implementations."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import (
    NOW,
    MICROSECOND,
    make_finding,
    create_df,
    collect_sorted,
    make_sale,
    make_status_change,
)
from tillwatch.operators import lifecycle, ordering, skew
from tillwatch.operators.components import connected_components
from tillwatch.operators.keys import highest_id, assign_missing_ids
from tillwatch.reports.sales import find_trial_conversions
from tillwatch.tables import FINDINGS, SALES, STATUS_CHANGES
from tillwatch.vocabulary import STATUSES

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(autouse=True)
def few_rows_make_a_key_hot(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)


def create_df_from_tuples(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.fixture(scope="module")
def grouped():
    """Return skewed (group, value, id) rows, with over a third of them in one group."""
    rng = Random(1)
    groups = ["a", "hot", "hot", "hot", "z", *(f"g{i}" for i in range(3))]
    rows = [
        (rng.choice(groups), rng.choice([None, *range(-9, 40)]), n) for n in range(1500)
    ]
    return [
        *rows,
        ("single", 3, -1),
        ("pair", 1, -2),
        ("pair", 2, -3),
        ("blank", None, -4),
    ]


@pytest.mark.parametrize("within", [["name"], []])
def test_row_numbers_are_consecutive_across_partitions(spark, grouped, within):
    counts, expected = Counter(), {}
    for name, _, row_id in sorted(
        grouped, key=lambda r: (r[1] is None, -(r[1] or 0), r[2])
    ):
        group = name if within else None
        counts[group] += 1
        expected[row_id] = counts[group]
    df = create_df_from_tuples(spark, grouped, "name", "value", "id")
    numbered_df = ordering.with_row_number(
        df, within, [F.desc("value"), "id"], "number"
    )
    assert dict(collect_sorted(numbered_df, "id", "number")) == expected


def test_row_numbering_splits_hot_key_across_partitions(spark, grouped):
    df = create_df_from_tuples(spark, grouped, "name", "value", "id")
    numbered_df = ordering.with_row_number(df, ["name"], ["id"], "number")
    rows = collect_sorted(numbered_df, "name", "spark_partition_id()", "number")
    assert len({partition_id for name, partition_id, _ in rows if name == "hot"}) > 1


def test_median_is_exact(spark, grouped):
    values_by_group = defaultdict(list)
    for name, value, _ in grouped:
        if value is not None:
            values_by_group[name].append(value)
    df = create_df_from_tuples(spark, grouped, "name", "value", "id")
    medians = dict(
        collect_sorted(ordering.exact_median(df, ["name"], "value", "median"))
    )
    assert medians == {name: median(values) for name, values in values_by_group.items()}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    fact_df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    salted_df = skew.salted_join(fact_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted(salted_df) == collect_sorted(
        fact_df.join(lookup_df, "key", how)
    )
    partition_sizes = Counter(collect_sorted(salted_df, "spark_partition_id()"))
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_salted_join_includes_keys_beyond_hot_key_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    fact_df = spark.range(500).selectExpr("id", "id % 5 AS key")
    lookup_df = spark.range(5).selectExpr("id AS key")
    assert skew.salted_join(fact_df, lookup_df, ["key"], ["id"]).count() == 500


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    new_df = spark.range(20_000).selectExpr("id AS name")
    existing_df = spark.range(100)
    max_id = highest_id(existing_df)
    ids = dict(collect_sorted(assign_missing_ids(new_df, max_id, ["name"])))
    assert len(set(ids.values())) == 20_000
    assert min(ids.values()) >= 100
    assert (
        dict(
            collect_sorted(assign_missing_ids(new_df.repartition(3), max_id, ["name"]))
        )
        == ids
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = range(300)
    star = range(1000, 1300)
    cycle = range(2000, 2003)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        *[(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (5, 5), (9999, 9999)],
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(create_df_from_tuples(spark, edges, "a", "b"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(chain), list(star), list(cycle)]


def test_trial_matches_first_subsequent_payment_with_skewed_keys(spark):
    rng = Random(2)
    sales = [
        make_sale(
            f"s{i}",
            gross=rng.choice(["0"] * 30 + ["7", "9"]),
            commission="0",
            buyer_id=rng.choice(["hot", "hot", "hot", "cool", f"b{i % 50}"]),
            is_free_trial=rng.choice([True, True, None]),
            created_at=rng.choice(
                [None, *(NOW + offset * MICROSECOND for offset in range(25))]
            ),
        )
        for i in range(900)
    ]
    payments = sorted(
        (s["created_at"], s["id"], s["buyer_id"])
        for s in sales
        if s["gross_amount"] != "0" and s["created_at"]
    )
    expected = {}
    for trial in (s for s in sales if s["is_free_trial"] and s["gross_amount"] == "0"):
        later_payments = (
            p for p in payments if trial["created_at"] and p[0] > trial["created_at"]
        )
        expected[trial["id"]] = next(
            (p[1] for p in later_payments if p[2] == trial["buyer_id"]), None
        )
    conversions_df = find_trial_conversions(create_df(spark, SALES, sales), NOW)
    assert (
        dict(collect_sorted(conversions_df, "transaction_id", "paid_transaction_id"))
        == expected
    )


def test_status_change_validation_matches_sequential_processing(spark):
    rng = Random(3)
    statuses = {
        finding_id: rng.choice([None, "detected", *STATUSES])
        for finding_id in range(1, 60)
    }
    statuses[0] = "detected"
    findings_df = create_df(
        spark, FINDINGS, [make_finding(n, status=s) for n, s in statuses.items()]
    )
    changes = [
        make_status_change(
            change_id,
            rng.choice([None, "Recovered", *STATUSES]),
            finding_id=rng.choice([0, None, rng.randrange(65), rng.randrange(65)]),
            at=NOW + rng.randrange(5) * MICROSECOND,
        )
        for change_id in rng.sample(range(5000), 1500)
    ]
    expected = []
    for change in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        status_before = statuses.get(change["finding_id"])
        reason = None
        if change["finding_id"] not in statuses:
            reason = "unknown_finding"
        elif change["new_status"] not in STATUSES:
            reason = "unknown_status"
        elif change["new_status"] not in lifecycle.ALLOWED_TRANSITIONS.get(
            status_before, ()
        ):
            reason = "illegal_move"
        else:
            statuses[change["finding_id"]] = change["new_status"]
        expected.append((change["change_id"], status_before, reason))

    validated_df = lifecycle.validate_status_changes(
        findings_df, create_df(spark, STATUS_CHANGES, changes + changes[:99])
    )
    assert collect_sorted(
        validated_df, "change_id", "status_before", "reason"
    ) == sorted(expected)
    updated_df = lifecycle.advance(findings_df, validated_df.filter("reason IS NULL"))
    assert dict(collect_sorted(updated_df, "id", "status")) == statuses
