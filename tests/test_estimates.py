"""Tests that the approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from random import Random

from tests.rows import DAY, NOW, make_finding, create_df, make_sale
from tillwatch.reports.findings import estimate_loss_quantiles
from tillwatch.reports.sales import estimate_affected_parties
from tillwatch.tables import FINDINGS, SALES


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    rng = Random(4)
    amounts = {
        "many": sorted(
            Decimal(int(rng.lognormvariate(7, 2)) + 1) / 100 for _ in range(40_000)
        ),
        "tied": [Decimal(5)] * 98 + [Decimal("99999999.99")] * 2,
        "one": [Decimal("0.01")],
    }
    rows = [
        make_finding(0, a, leakage_type=leakage_type)
        for leakage_type, group in amounts.items()
        for a in group
    ]
    rows += [
        make_finding(0, "0", leakage_type="one"),
        make_finding(0, "-1", leakage_type="no loss"),
    ]
    estimates = estimate_loss_quantiles(
        create_df(spark, FINDINGS, rows).repartition(8)
    ).collect()
    assert {row.leakage_type: row.finding_count for row in estimates} == {
        leakage_type: len(group) for leakage_type, group in amounts.items()
    }
    for leakage_type, count, *quantiles in estimates:
        tolerance = 0.005 * count + 1
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(amounts[leakage_type], estimate) + 1
            max_rank = bisect_right(amounts[leakage_type], estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_estimates_distinct_affected_parties_per_window(spark):
    rng = Random(5)
    days = [NOW - age * DAY for age in (0, 1, 29, 30, 31, 100)]
    leaking_sales = [
        make_sale(
            seller_id=rng.choice(["", "a", "A", "a "]),
            buyer_id=f"b{rng.randrange(30_000)}",
            created_at=rng.choice(days),
            has_leakage=True,
        )
        for _ in range(40_000)
    ]
    excluded_sales = [
        make_sale(has_leakage=None),
        make_sale(has_leakage=True, created_at=None),
    ]
    estimates = estimate_affected_parties(
        create_df(spark, SALES, leaking_sales + excluded_sales)
    ).collect()
    assert sorted(row.report_date for row in estimates) == sorted(
        day.date() for day in days
    )
    for row in estimates:
        window_sales = [
            s
            for s in leaking_sales
            if 0 <= (row.report_date - s["created_at"].date()).days < 30
        ]
        buyer_count = len({s["buyer_id"] for s in window_sales})
        assert (row.leaking_transactions, row.affected_sellers) == (
            len(window_sales),
            4,
        )
        assert abs(row.affected_buyers - buyer_count) <= 0.05 * buyer_count
