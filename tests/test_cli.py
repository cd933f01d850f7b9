"""Test the command-line interface."""

import json

import pytest

from tests.rows import NOW, collect_sorted, create_store, stored, write_tables
from tests.shop import STORED_TABLES, PENDING_INPUTS
from tillwatch.cli import build_parser, main
from tillwatch.tables import SALES


def test_job_uses_run_at_and_policy_options(spark, tmp_path, capsys):
    store_dir = create_store(spark, tmp_path, STORED_TABLES)
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"exempt_sellers": ["ann"]}))
    options = ["--run-at", "2025-06-30T22:00+02:00", "--policy", str(policy_path)]
    main(["job", "validate-commissions", "--store-dir", store_dir, *options], spark)
    assert "unpaid" in capsys.readouterr().out
    audit_results = stored(spark, store_dir, SALES, "id", "has_leakage", "processed_at")
    assert ("unpaid", False, NOW) in audit_results


def test_query_reads_records_written_by_stream(spark, tmp_path):
    store_dir = create_store(spark, tmp_path, STORED_TABLES)
    output_dir = str(tmp_path / "result")
    input_dir = write_tables(tmp_path / "input", PENDING_INPUTS)
    main(
        ["stream", "capture", "--input-dir", input_dir, "--store-dir", store_dir], spark
    )
    options = ["--id-patterns", "ne_", "f%", "--output", output_dir]
    main(["query", "records-by-id-pattern", "--data-dir", store_dir, *options], spark)
    assert collect_sorted(spark.read.parquet(output_dir), "record_id") == [
        ("fine",),
        ("new",),
    ]


def test_purge_requires_id_patterns(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["job", "purge-sales", "--store-dir", "somewhere"])
    assert "--id-patterns" in capsys.readouterr().err


def test_sql_can_query_store_tables_and_views(spark, tmp_path):
    store_dir = create_store(spark, tmp_path, STORED_TABLES)
    output_dir = str(tmp_path / "result")
    statement = """
        SELECT buyer_id, (SELECT count(*) FROM alert_outbox) AS alerts
        FROM active_high_value_findings JOIN stored_transactions ON id = transaction_id"""
    main(
        [
            "sql",
            "--store-dir",
            store_dir,
            "--statement",
            statement,
            "--output",
            output_dir,
        ],
        spark,
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [("bob", 0)]


def test_missing_directory_exits_with_clear_error(spark, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    with pytest.raises(SystemExit, match="has no table stored_transactions"):
        main(["job", "audit-backlog", "--store-dir", missing_dir], spark)
    with pytest.raises(SystemExit, match="to stream from"):
        main(
            [
                "stream",
                "capture",
                "--input-dir",
                missing_dir,
                "--store-dir",
                missing_dir,
            ],
            spark,
        )
