"""Compare each catalog query with its DuckDB reference SQL on example, edge-case and empty tables."""

from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from tests.ahead import worked_ahead
from tests.rows import to_multiset, comparable
from tillwatch.plans.catalog import QUERIES

# Approximate and model-based queries have their own tests.
QUERIES_WITHOUT_SQL = {
    "approx_leakage_quantiles",
    "approx_affected_parties",
    "leak_risk_scores",
    "partner_seller_anomalies",
    "recovery_likelihood_scores",
    "seller_anomaly_detection",
}

ORDERED_QUERIES = {
    "active_high_value_findings",
    "assignee_workload",
    "commission_loss_by_category",
    "commission_shortfalls",
    "discount_usage_summary",
    "findings_by_severity",
    "findings_by_status",
    "findings_by_type",
    "hourly_throughput",
    "invalid_discount_transactions",
    "leakage_by_category",
    "leakage_trend",
    "leaking_transactions",
    "recent_daily_stats",
    "stored_summary_report",
    "transactions_per_day",
    "unassigned_urgent_findings",
    "weekly_summaries",
}

FREE_TEXT_COLUMNS = {"description", "evidence", "body"}


@pytest.fixture(scope="module")
def folders(odd_dir, example_dir, empty_dir):
    return {"odd": odd_dir, "example": example_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, data):
        # Avoid collect(), which can end early if another thread is the first to use MLlib.
        return get_schema_and_rows(QUERIES[name](spark, folders[data]).toArrow())

    with worked_ahead(request, run_query, "name", "data") as futures:
        yield futures


def get_schema_and_rows(table):
    """Return an Arrow table's schema as (name, type) pairs and its rows as tuples."""
    schema = [(field.name, str(field.type)) for field in table.schema]
    return schema, list(zip(*(column.to_pylist() for column in table.columns)))


def get_sql_statement(name):
    statements = vars(import_module(f"{QUERIES[name].__module__}_sql"))
    return statements.get(name.upper()) or statements[f"{name.upper()}_FACTS"]


def run_in_duckdb(statement, input_dir):
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return get_schema_and_rows(connection.sql(statement).to_arrow_table())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["odd", "example", "empty"])
def test_query_matches_reference_sql(results, folders, name, data):
    schema, rows = results[name, data].result()
    assert rows or data != "example"
    if name in QUERIES_WITHOUT_SQL:
        assert bool(rows) == (data != "empty")
        return

    expected_schema, expected_rows = run_in_duckdb(
        get_sql_statement(name), folders[data]
    )
    assert schema[: len(expected_schema)] == expected_schema
    assert set(dict(schema[len(expected_schema) :])) <= FREE_TEXT_COLUMNS
    assert to_multiset(row[: len(expected_schema)] for row in rows) == to_multiset(
        expected_rows
    )
    if name in ORDERED_QUERIES:
        assert list(map(comparable, rows)) == list(map(comparable, expected_rows))
