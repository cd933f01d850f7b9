"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.rows import NOW, create_df, payload, make_post, create_store
from tests.shop import STORED_TABLES
from tillwatch.jobs.audits import capture_and_audit
from tillwatch.operators import commission, ingest, marks, messages
from tillwatch.plans.catalog import QUERIES
from tillwatch.policy import DEFAULT_POLICY
from tillwatch.sources.exports import read_export
from tillwatch.sources.folders import read_tables
from tillwatch.sources.store import Store
from tillwatch.tables import (
    ALERT_OUTBOX,
    DISCOUNT_RULES,
    FINDINGS,
    POSTS,
    PRICING_RULES,
    SALES,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, example_dir, capsys):
    def explain(name, execute=False):
        result_df = QUERIES[name](spark, example_dir)
        if execute:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["commission_findings", "discount_findings"])
def test_audit_with_small_rule_tables_avoids_shuffle(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: .*IsNull\(processed_at\)", plan)


def test_health_check_reads_each_sales_column_at_most_once(plan_of):
    plan = plan_of("health_check_job")
    scans = re.findall(
        rf"Location: .*{SALES.name}.*\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    scanned_columns = [column for scan in scans for column in scan.split(",")]
    assert len(scans) == 2
    assert len(scanned_columns) == len(set(scanned_columns)) == 6


def test_mark_sales_avoids_shuffle_and_job_returns_persisted_rows(
    spark, example_dir, plan_of, capsys
):
    sales_df, *rule_dfs = read_tables(
        spark, example_dir, SALES, PRICING_RULES, DISCOUNT_RULES
    )
    marks.mark_sales(commission.pending(sales_df), *rule_dfs, NOW).explain("formatted")
    plan = capsys.readouterr().out
    assert count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: .*IsNull\(processed_at\)", plan)
    assert "Join" not in plan_of("backlog_audit_job")


@pytest.fixture
def written_plans(monkeypatch):
    """Print the physical plan before each Parquet write."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


def find_table_scans(plans, table_pattern):
    return re.findall(rf"Location: .*/{table_pattern}\b.*\n(.*)", plans)


def test_recent_daily_stats_pushes_down_date_filter(plan_of, written_plans):
    filters = find_table_scans(
        plan_of("recent_daily_stats"), "(?:stored_transactions|leakage_findings)"
    )
    assert len(filters) == 3
    assert all(
        "GreaterThanOrEqual(created_at,2025-05-31" in pushed for pushed in filters
    )


def test_status_changes_are_scanned_once(plan_of, written_plans):
    assert (
        len(find_table_scans(plan_of("rejected_status_changes"), "status_changes")) == 1
    )


def test_micro_batch_does_not_scan_existing_findings_or_alerts(
    spark, tmp_path, written_plans, capsys
):
    store = Store(spark, create_store(spark, tmp_path, STORED_TABLES))
    for post_id in (1, 2):
        existing_dirs = store.folders(FINDINGS) + store.folders(ALERT_OUTBOX)
        capsys.readouterr()
        posts_df = create_df(
            spark, POSTS, [make_post(post_id, payload(f"n{post_id}", commission=0))]
        )
        capture_and_audit(store, posts_df, NOW, DEFAULT_POLICY)
        store.commit()
    plans = capsys.readouterr().out
    assert len(existing_dirs) == 3 and not any(path in plans for path in existing_dirs)


def test_parse_posts_avoids_shuffle(spark, example_dir, capsys):
    ingest.parse_posts(*read_tables(spark, example_dir, POSTS)).explain("formatted")
    assert count_shuffles(capsys.readouterr().out) == 0


def test_unused_columns_and_string_expressions_are_pruned(plan_of):
    plan = plan_of("commission_loss_by_category")
    assert "buyer_id" not in plan
    assert "concat" not in plan


def test_leakage_trend_skips_unused_seller_ranking(plan_of):
    assert "seller_id" not in plan_of("leakage_trend")


@pytest.mark.parametrize("name", ["discount_request_verdicts"])
def test_json_body_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["priority_queue", "recent_transactions", "top_leaking_sellers"]
)
def test_top_n_query_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_daily_top_sellers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("daily_top_sellers"))


def test_discount_validation_uses_skew_join_when_rules_cannot_be_broadcast(
    plan_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    plan = plan_of("discount_request_verdicts", execute=True)
    assert "Broadcast" not in plan
    assert "skew=true" in plan


def test_widest_projections_stay_below_jit_method_size_limit(
    spark, example_dir, tmp_path, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    tables = (SALES, PRICING_RULES, DISCOUNT_RULES, POSTS)
    sales_df, pricing_rules_df, discount_rules_df, posts_df = read_tables(
        spark, example_dir, *tables
    )
    for df in (
        marks.collect_all_findings(sales_df, pricing_rules_df, discount_rules_df, NOW),
        messages.alerts(
            commission.commission_findings(sales_df, pricing_rules_df, NOW)
        ),
        ingest.parse_posts(posts_df).filter("violations != ''"),
        read_export(spark, str(tmp_path), NOW),
    ):
        df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
