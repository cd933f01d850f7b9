"""Command-line interface: ``tillwatch job|stream|query NAME`` or ``tillwatch sql``, with options.

Each command maps to a library function, with options generated from that function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import to_naive_utc, utc_now
from tillwatch.jobs import (
    audits,
    capture,
    corrections,
    end_to_end,
    maintenance,
    outboxes,
    recovery,
    reporting,
    rules,
    setup,
)
from tillwatch.operators.recovery import EmptyTeam
from tillwatch.plans.catalog import QUERIES
from tillwatch.policy import AuditPolicy
from tillwatch.runtime.session import build_session
from tillwatch.sources.markers import ConcurrentWrite
from tillwatch.sources.store import MissingColumns, MissingTable
from tillwatch.streaming import audits as audit_streams
from tillwatch.streaming import chain, totals
from tillwatch.views import run_sql

JOBS = (
    setup.set_up_store,
    setup.load_exports,
    recovery.load_team,
    rules.merge_pricing_edits,
    rules.merge_discount_edits,
    rules.reset_discount_usage,
    capture.capture_sales,
    capture.screen_posts,
    capture.insert_exported_sales,
    corrections.replace_resent_sales,
    audits.validate_commissions,
    audits.validate_discounts,
    audits.validate_both,
    audits.audit_backlog,
    audits.record_backlog_findings,
    end_to_end.audit_end_to_end,
    reporting.report_yesterday,
    reporting.backfill_summaries,
    reporting.remove_summary,
    recovery.assign_findings,
    recovery.apply_status_changes,
    recovery.reset_assignments,
    outboxes.queue_alerts,
    outboxes.queue_reports,
    outboxes.queue_tasks,
    maintenance.check_health,
    maintenance.repair_marks,
    maintenance.purge_sales,
    maintenance.archive_old_records,
    maintenance.compact_store,
    maintenance.list_unused_folders,
)

STREAMS = (
    audit_streams.start_capture,
    audit_streams.start_live_audit,
    audit_streams.start_commission_audit,
    audit_streams.start_discount_audit,
    chain.start_chained_audit,
    totals.start_daily_totals,
    totals.start_discount_usage,
)

MAX_DISPLAY_ROWS = 50


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as naive UTC, assuming UTC if it has no offset."""
    return to_naive_utc(datetime.fromisoformat(text))


def policy_file(path: str) -> AuditPolicy:
    """Load an audit policy from a local JSON file."""
    return AuditPolicy.from_json(Path(path).read_text(encoding="utf-8"))


# argparse settings per parameter type. Parameters of other types can be set only from Python.
_ARGPARSE_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": moment, "metavar": "TIME"},
    datetime | None: {"type": moment, "metavar": "TIME"},
    Sequence[str]: {"nargs": "+", "metavar": "TEXT"},
    AuditPolicy: {"type": policy_file, "metavar": "FILE"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job, stream and query."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Audit sales for lost revenue."
    )
    subparsers = parser.add_subparsers(required=True)
    for group_name, help_text, functions in [
        ("job", "change an audit store", JOBS),
        ("stream", "keep an audit store up to date", STREAMS),
        (
            "query",
            "read a store or a folder of tables without changing it",
            QUERIES.values(),
        ),
    ]:
        group_parser = subparsers.add_parser(group_name, help=help_text)
        commands = group_parser.add_subparsers(required=True, metavar="NAME")
        for function in functions:
            name = function.__name__.removeprefix("start_").replace("_", "-")
            description = inspect.getdoc(function).replace("``", "")
            command_parser = commands.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            _add_options(command_parser, function)
    _add_options(
        subparsers.add_parser("sql", help="run Spark SQL over the tables of a store"),
        run_sql,
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and display or save its result."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)

    try:
        result = function(
            spark or build_session(f"tillwatch {function.__name__}"), **options
        )
    except (
        ConcurrentWrite,
        EmptyTeam,
        FileNotFoundError,
        MissingColumns,
        MissingTable,
    ) as error:
        raise SystemExit(f"tillwatch: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result:
        print("\n".join(result))


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] not in _ARGPARSE_OPTIONS_BY_TYPE:
            continue
        if name == "run_at" and type_hints[name] is datetime:
            default_kwargs = {
                "default": utc_now(),
                "help": "the run time in UTC (default: now)",
            }
        else:
            default_kwargs = {
                "default": argparse.SUPPRESS,
                "required": parameter.default is parameter.empty,
            }
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **_ARGPARSE_OPTIONS_BY_TYPE[type_hints[name]],
            **default_kwargs,
        )
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--output", help="a new folder in which to save the whole result"
        )
    parser.set_defaults(function=function)
