"""Render alerts, daily reports and recovery tasks as outbox rows. Delivery is handled elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, case_when, columns, is_in, quoted
from tillwatch.functions.json_text import pretty_print_json, json_object
from tillwatch.functions.money import format_dollars
from tillwatch.functions.text import render_template, escape_html
from tillwatch.functions.times import format_long_date
from tillwatch.policy import DASHBOARD_URL
from tillwatch.tables import ALERT_OUTBOX, REPORT_OUTBOX, TASK_OUTBOX
from tillwatch.vocabulary import DISCOUNT_TYPES, URGENT_SEVERITIES, SEVERITIES

# Chat and email filters match on these subject lines.
ALERT_SUBJECTS = {
    "critical": "🔴 CRITICAL Leakage Alert",
    "high": "🟡 HIGH Leakage Alert",
}
REPORT_SUBJECT = "📊 Daily Leakage Report - {day}"
TASK_SUBJECT = "🎯 New Recovery Task: ${leakage_amount} - {leakage_type}"

# Severity label colours for task emails.
SEVERITY_COLORS = {"critical": "#dc2626", "high": "#ea580c"}
OTHER_SEVERITY_COLOR = "#65a30d"

_TASK_HTML_TEMPLATE = """\
<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>Finding {finding_id}</title></head><body>
<h1>Please recover ${leakage_amount}</h1>
<table>
<tr><th align="left">Sale</th><td>{sale}</td></tr>
<tr><th align="left">Type</th><td>{kind}</td></tr>
<tr><th align="left">Severity</th><td style="color: {severity_color}">{severity_label}</td></tr>
</table>
<p>{description_html}</p>
{evidence}<p><a href="{address}">Open finding {finding_id}</a></p>
</body></html>"""


def alerts(findings: DataFrame, dashboard_url: str = DASHBOARD_URL) -> DataFrame:
    """Build one chat message per critical or high-severity commission finding."""
    urgent_findings = findings.filter(
        f"{is_in('severity', URGENT_SEVERITIES)} AND NOT {is_in('leakage_type', DISCOUNT_TYPES)}"
    )
    formatted = assign(
        urgent_findings,
        subject=_severity_case_sql(ALERT_SUBJECTS),
        amount_text=format_dollars("leakage_amount"),
        link=_dashboard_link_sql(dashboard_url, "findings", "transaction_id"),
    )
    body = json_object(
        text="subject",
        amount="amount_text",
        type="leakage_type",
        transaction_id="transaction_id",
        description="description",
        link="link",
    )
    return assign(formatted, body=body).selectExpr(*ALERT_OUTBOX.columns)


def reports(summaries: DataFrame, dashboard_url: str = DASHBOARD_URL) -> DataFrame:
    """Build one chat message per daily summary."""
    percentage_sql = (
        "IF(total_transactions = 0, '0', CAST(round(leakage_percentage, 1) AS string))"
    )
    line = render_template(
        "• {kind.key}: ${kind.value.amount} ({kind.value.count} cases)"
    )
    lines = f"transform(sort_array(map_entries(leakage_by_type)), kind -> {line})"
    formatted = summaries.select(
        "*",
        *columns(
            subject=render_template(
                REPORT_SUBJECT, day=format_long_date("report_date")
            ),
            total_text=format_dollars("total_leakage_amount"),
            share_text=render_template(
                "{transactions_with_leakage} / {total_transactions} ({share}%)",
                share=percentage_sql,
            ),
            type_lines=f"array_join({lines}, '\\n')",
            link=_dashboard_link_sql(dashboard_url, "reports", "report_date"),
        ),
    )
    body = json_object(
        text="subject",
        total_leakage="total_text",
        leaking_transactions="share_text",
        findings="total_findings",
        critical="critical_findings",
        high="high_findings",
        medium="medium_findings",
        by_type="type_lines",
        link="link",
    )
    return assign(formatted, body=body).selectExpr(*REPORT_OUTBOX.columns)


def build_task_emails(
    findings: DataFrame, dashboard_url: str = DASHBOARD_URL
) -> DataFrame:
    """Build one HTML email per assigned finding that is under investigation.

    ``task_key`` identifies the assignment, so reassigning a finding creates a new task.
    """
    formatted = assign(
        findings.filter("status = 'investigating' AND assigned_to IS NOT NULL"),
        task_key=render_template("{id}/{assigned_at}/{assigned_to}"),
        finding_id="id",
        recipient="assigned_to",
        subject=render_template(TASK_SUBJECT),
        severity_label=_severity_case_sql(
            {severity: severity.upper() for severity in SEVERITIES}
        ),
        severity_color=_severity_case_sql(SEVERITY_COLORS, OTHER_SEVERITY_COLOR),
        description_html=escape_html("coalesce(description, '')"),
        link=_dashboard_link_sql(dashboard_url, "findings", "id"),
    )
    evidence_html = escape_html(pretty_print_json("evidence"))
    body = render_template(
        _TASK_HTML_TEMPLATE,
        sale=escape_html("transaction_id"),
        kind=escape_html("leakage_type"),
        evidence=f"coalesce(concat('<h2>Evidence</h2>\\n<pre>', {evidence_html}, '</pre>\\n'), '')",
        address=f"""replace({escape_html("link")}, '"', '&quot;')""",
    )
    return assign(formatted, body=body).selectExpr(*TASK_OUTBOX.columns)


def _severity_case_sql(
    text_by_severity: dict[str, str], otherwise: str | None = None
) -> str:
    branches = [
        (f"severity = {quoted(severity)}", quoted(text))
        for severity, text in text_by_severity.items()
    ]
    return case_when(branches, otherwise=quoted(otherwise))


def _dashboard_link_sql(dashboard_url: str, page: str, id_col: str) -> str:
    return f"concat({quoted(f'{dashboard_url}/{page}/')}, CAST({id_col} AS string))"
