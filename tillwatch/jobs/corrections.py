"""Cascading deletes of sales, and replacement of resent sales."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import timestamp_literal
from tillwatch.jobs.audits import (
    MAX_FINDING_ID_KEY,
    get_max_finding_id,
    record_new_sale_findings,
)
from tillwatch.operators import ingest, marks
from tillwatch.operators.keys import matching
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.scratch import materialize
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.folders import read_table
from tillwatch.sources.store import Store
from tillwatch.tables import (
    ALERT_OUTBOX,
    ALL_FINDINGS,
    ASSIGNMENTS,
    DISCOUNT_ISSUES,
    DISCOUNT_RULES,
    FINDINGS,
    POSTS,
    PRICING_RULES,
    SALES,
    TASK_OUTBOX,
    VALIDATION_REQUESTS,
)

_TABLES_REFERENCING_SALES = (
    FINDINGS,
    FINDINGS.archive,
    ALERT_OUTBOX,
    ASSIGNMENTS,
    DISCOUNT_ISSUES,
    VALIDATION_REQUESTS,
)


def replace_resent_sales(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace each stored sale that the input posts resend with different values.

    The old version is deleted with its findings and messages. The latest valid post replaces it
    and is audited, so it may raise a new alert. Returns each new version with its leakage flags,
    ``previous_gross_amount``, ``finding_count``, ``removed_findings`` and ``alerts``.
    """
    with Store(spark, store_dir) as store:
        old_findings = store.read(ALL_FINDINGS)
        posts = read_table(spark, input_dir, POSTS)
        resent = materialize(ingest.find_resent_sales(posts, store.read(SALES)))
        delete_sales(store, lambda id_column: resent.selectExpr(f"id AS {id_column}"))
        rules = store.read(PRICING_RULES), store.read(DISCOUNT_RULES)
        inserted = store.append(SALES, marks.mark_sales(resent, *rules, run_at, policy))
        record_new_sale_findings(
            store, inserted, run_at, policy, found_at=timestamp_literal(run_at)
        )

    replaced = inserted.join(resent.select("id", "previous_gross_amount"), "id")
    count_sources = {
        "finding_count": store.read(FINDINGS),
        "removed_findings": old_findings,
        "alerts": store.read(ALERT_OUTBOX),
    }
    for column, df in count_sources.items():
        matched = df.selectExpr("transaction_id AS id").join(resent, "id", "left_semi")
        replaced = replaced.join(
            matched.groupBy("id").count().toDF("id", column), "id", "left"
        )
    return replaced.fillna(dict.fromkeys(count_sources, 0))


def delete_sales(store: Store, build_filter: Callable[[str], str | DataFrame]) -> None:
    """Delete sales with their findings, alerts, tasks, assignments, issues and queued requests.

    ``build_filter`` takes the name of a sale id column and returns either a SQL predicate on it or
    a DataFrame of ids with that column name. The ids of deleted findings are never reused.
    """
    delete_filter = build_filter("transaction_id")
    findings = store.read(ALL_FINDINGS)
    store.counters[MAX_FINDING_ID_KEY] = get_max_finding_id(store)
    finding_ids = matching(findings, delete_filter).selectExpr("id AS finding_id")
    run_in_parallel(
        store.spark,
        partial(store.remove, SALES, build_filter("id")),
        partial(store.remove, TASK_OUTBOX, finding_ids),
        *(
            partial(store.remove, table, delete_filter)
            for table in _TABLES_REFERENCING_SALES
        ),
    )
