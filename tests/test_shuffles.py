"""Tests that small updates avoid shuffling unaffected rows, even when join keys cannot be broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import (
    NOW,
    make_discount_request,
    make_discount_rule,
    make_finding,
    collect_sorted,
    payload,
    make_post,
    make_pricing_rule,
    make_sale,
    stored,
    make_validation_request,
    write_tables,
)
from tillwatch.jobs import audits
from tillwatch.operators import sieve
from tillwatch.operators.keys import exclude_matching
from tillwatch.sources.folders import create_scratch_store
from tillwatch.streaming.audits import start_commission_audit
from tillwatch.streaming.chain import start_chained_audit
from tillwatch.tables import (
    DAILY_TOTALS,
    DISCOUNT_REQUESTS,
    DISCOUNT_RULES,
    FINDINGS,
    POSTS,
    PRICING_RULES,
    REJECTED_POSTS,
    SALES,
    VALIDATION_REQUESTS,
)

MANY, FEW = 2_000, 40


@pytest.fixture(autouse=True)
def keys_are_too_many_to_broadcast(monkeypatch, configure):
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def shuffled(monkeypatch, capsys):
    """Return a function that lists the row count of each shuffle in the writes captured so far."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    row_count_pattern = re.compile(r"ShuffleQueryStage .*rowCount=([\d.E+]+)")
    return lambda: [
        float(count) for count in row_count_pattern.findall(capsys.readouterr().out)
    ]


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory for an input directory and store with many zero-commission sales and a few requests."""

    def create_input_and_store(overrides):
        tables = {
            SALES: [make_sale(f"s{n}", commission="0") for n in range(MANY)],
            VALIDATION_REQUESTS: [
                make_validation_request(n, f"s{n}") for n in range(FEW)
            ],
            PRICING_RULES: [make_pricing_rule()],
            DISCOUNT_RULES: [make_discount_rule()],
            FINDINGS: [],
            **overrides,
        }
        input_dir = write_tables(tmp_path, tables)
        return input_dir, create_scratch_store(spark, input_dir, *tables)

    return create_input_and_store


@pytest.mark.parametrize(
    ("max_blocks", "most"), [(sieve.MAX_BLOCKS, 2_500), (3, 20_000)]
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    split_dfs = sieve.split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10)
    )
    candidate_ids, excluded_ids = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(candidate_ids + excluded_ids) == list(range(20_000))
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_ids) and len(candidate_ids) <= most
    )


@pytest.mark.parametrize("dtype", ["bigint", "int"])
def test_exclude_matching_equals_anti_join_for_null_duplicate_and_mixed_type_keys(
    spark, dtype
):
    df = spark.range(900).selectExpr(
        "id AS n", "nullif(id % 300, 7) AS a", "string(id % 2) AS b"
    )
    keys_df = df.filter("n % 7 = 0").selectExpr(f"CAST(a AS {dtype}) AS a", "b")
    expected_df = df.join(keys_df, ["a", "b"], "left_anti")
    assert collect_sorted(
        exclude_matching(df, keys_df.union(keys_df)), "n"
    ) == collect_sorted(expected_df, "n")


def test_validate_both_does_not_shuffle_unaffected_sales(spark, shop, shuffled):
    discount_requests = [
        make_discount_request(n, transaction_id=f"s{FEW + n}") for n in range(FEW)
    ]
    input_dir, store_dir = shop({DISCOUNT_REQUESTS: discount_requests})
    updated_df = audits.validate_both(spark, input_dir, store_dir, NOW)
    assert max(shuffled()) < MANY / 4
    assert collect_sorted(updated_df, "id") == sorted(
        (f"s{n}",) for n in range(2 * FEW)
    )
    assert stored(spark, store_dir, SALES, "id") == sorted(
        (f"s{n}",) for n in range(MANY)
    )


def test_request_batch_does_not_shuffle_unaffected_sales_or_findings(
    spark, shop, shuffled
):
    existing_findings = [
        make_finding(n, transaction_id=f"s{n}", leakage_type="missing_commission")
        for n in range(FEW // 2, MANY)
    ]
    input_dir, store_dir = shop({FINDINGS: existing_findings})
    start_commission_audit(spark, input_dir, store_dir, run_at=NOW).awaitTermination()
    assert max(shuffled()) < MANY / 4
    assert stored(spark, store_dir, FINDINGS, "transaction_id") == stored(
        spark, store_dir, SALES, "id"
    )


def test_validate_commissions_leaves_unrequested_sales_unshuffled_and_pending(
    spark, shop, shuffled
):
    sale_ids = [*(f"s{n}" for n in range(FEW)), "unknown", None]
    _, store_dir = shop(
        {
            VALIDATION_REQUESTS: [
                make_validation_request(*args) for args in enumerate(sale_ids)
            ]
            * 2
        }
    )
    results_df = audits.validate_commissions(spark, store_dir, NOW)
    assert max(shuffled()) < MANY / 4
    assert collect_sorted(results_df, "leakage_type") == [("missing_commission",)] * FEW
    assert (
        stored(spark, store_dir, SALES, "processed_at")
        == [(None,)] * (MANY - FEW) + [(NOW,)] * FEW
    )
    quarantined = stored(
        spark, store_dir, VALIDATION_REQUESTS.quarantine, "transaction_id"
    )
    assert quarantined == [(None,), ("unknown",)]


def test_chained_audit_does_not_shuffle_existing_sales(spark, shop, shuffled):
    posts = [
        make_post(n, payload(f"s{n}", commission=0))
        for n in range(MANY - 5, MANY + FEW)
    ]
    input_dir, store_dir = shop(
        {POSTS: [*posts, make_post(0, payload(None))], VALIDATION_REQUESTS: []}
    )
    start_chained_audit(spark, input_dir, store_dir, run_at=NOW).awaitTermination()
    assert max(shuffled()) < MANY / 4
    totals = stored(
        spark,
        store_dir,
        DAILY_TOTALS,
        "total_transactions",
        "transactions_with_leakage",
    )
    assert totals == [(MANY + FEW, FEW)]
    assert stored(spark, store_dir, REJECTED_POSTS, "post_id") == [(0,)]
