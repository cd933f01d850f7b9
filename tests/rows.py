"""Factories for small test tables. Rows use typical default values unless a test overrides them."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.sources.folders import create_scratch_store
from tillwatch.sources.store import Store

NOW = datetime(2025, 6, 30, 20)
YESTERDAY = datetime(2025, 6, 29, 12)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_sale(id="s1", gross="100", commission="15", net=None, rate="15", **overrides):
    """Build an unprocessed sale that has no leakage under ``make_pricing_rule()``."""
    return {
        "id": id,
        "seller_id": "ann",
        "buyer_id": "bob",
        "category": "pottery",
        "product_type": "lesson",
        "gross_amount": gross,
        "commission_amount": commission,
        "commission_rate": rate,
        "net_to_seller": Decimal(gross) - Decimal(commission) if net is None else net,
        "is_free_trial": False,
        "has_leakage": False,
        "leakage_amount": "0",
        "created_at": YESTERDAY,
        **overrides,
    }


def make_pricing_rule(id=1, **overrides):
    """Build a pricing rule with a 15% take rate and a minimum price of 50."""
    return {
        "id": id,
        "category": "pottery",
        "product_type": "lesson",
        "base_take_rate": "15",
        "minimum_price": "50",
        "is_active": True,
        **overrides,
    }


def make_discount_rule(code="TENOFF", id=1, **overrides):
    """Build a rule for 10% off purchases of 50 or more, valid at ``NOW`` and well below its usage cap."""
    return {
        "id": id,
        "code": code,
        "discount_type": "percentage",
        "discount_value": "10",
        "minimum_purchase": "50",
        "max_uses": 100,
        "current_uses": 0,
        "valid_from": NOW - 30 * DAY,
        "valid_until": NOW + 30 * DAY,
        "is_active": True,
        **overrides,
    }


def make_finding(id=1, amount="5", **overrides):
    """Build an unassigned finding in ``detected`` status for ``make_sale()``."""
    return {
        "id": id,
        "transaction_id": "s1",
        "leakage_type": "wrong_rate",
        "severity": "medium",
        "leakage_amount": amount,
        "status": "detected",
        "created_at": YESTERDAY,
        **overrides,
    }


def payload(id="s1", **overrides):
    """Build a sale notification payload matching ``make_sale()``."""
    return {
        "id": id,
        "seller_id": "ann",
        "buyer_id": "bob",
        "category": "pottery",
        "product_type": "lesson",
        "amount": 100,
        "commission": 15,
        "commission_rate": 15,
        "net_to_seller": 85,
        **overrides,
    }


def make_post(post_id, body, at=YESTERDAY):
    return {"post_id": post_id, "received_at": at, "body": _serialize_body(body)}


def make_discount_request(request_id, body=None, at=YESTERDAY, **overrides):
    """Build a request whose body defaults to a valid redemption of ``make_discount_rule()``."""
    default_body = {
        "transaction_id": "s1",
        "discount_code": "TENOFF",
        "gross_amount": 100,
        "commission_amount": 13.5,
        "net_to_seller": 76.5,
    }
    body = {**default_body, **overrides} if body is None else body
    return {"request_id": request_id, "received_at": at, "body": _serialize_body(body)}


def make_validation_request(request_id, transaction_id):
    return {
        "request_id": request_id,
        "received_at": YESTERDAY,
        "transaction_id": transaction_id,
    }


def make_status_change(change_id, new_status, finding_id=1, at=NOW, **overrides):
    return {
        "change_id": change_id,
        "changed_at": at,
        "finding_id": finding_id,
        "new_status": new_status,
        **overrides,
    }


def team(*names):
    """Build team members with assignment slots in ``names`` order, and return the rows reversed."""
    members = [
        {"slot": 3 * index, "email": f"{name}@team.example", "member_name": name}
        for index, name in enumerate(names)
    ]
    return members[::-1]


def create_arrow_table(table, rows):
    """Convert rows to an Arrow table using the table's input schema, which omits derived fields."""
    arrays = {}
    for field in table.fields:
        if field.derived:
            continue
        values = [row.get(field.name) for row in rows]
        if field.dtype.startswith("decimal"):
            dtype = pa.decimal128(*map(int, re.findall(r"\d+", field.dtype)))
            values = [None if value is None else Decimal(value) for value in values]
        else:
            dtype = _ARROW_TYPES[field.dtype]
        arrays[field.name] = pa.array(values, dtype)
    return pa.table(arrays)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(input_dir, rows_by_table):
    """Append one Parquet file to each table under ``input_dir`` and return that directory's path."""
    for table, rows in rows_by_table.items():
        table_dir = Path(input_dir) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / f".{uuid4().hex}.parquet"
        pq.write_table(create_arrow_table(table, rows), temp_path)
        # Rename the hidden file atomically so that a running stream never reads a partial file.
        temp_path.rename(table_dir / temp_path.name[1:])
    return str(input_dir)


def create_store(spark, base_dir, rows_by_table):
    """Create a store seeded with the given tables and return its path."""
    return create_scratch_store(
        spark, write_tables(Path(base_dir) / "start", rows_by_table), *rows_by_table
    )


def stored(spark, store_dir, table, *names):
    """Read the given columns of a stored table as sorted tuples."""
    return collect_sorted(Store(spark, store_dir).read(table), *names)


def collect_sorted(df, *names):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*names or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows):
    """Count rows for order-independent comparison, rounding floats to nine significant digits."""
    return Counter(comparable(row) for row in rows)


def comparable(row):
    return tuple(
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )


def _serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)
