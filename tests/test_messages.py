"""Tests for alert, report and task message bodies. The injection payload is synthetic."""

import json
from html import unescape

from tests.rows import NOW, make_finding, create_df, make_sale
from tillwatch.operators import messages, summaries
from tillwatch.tables import FINDINGS, SALES

INJECTION_PAYLOAD = '</td><script>"x" & \\ \n😀'


def build_task_message(spark, **overrides):
    finding = make_finding(
        status="investigating", assigned_to="li@team.example", **overrides
    )
    return messages.build_task_emails(
        create_df(spark, FINDINGS, [finding]), 'https://host.example/"a&b'
    ).first()


def test_alerts_are_valid_json_and_limited_to_severe_commission_findings(spark):
    findings = [
        make_finding(
            1,
            "1234.5",
            transaction_id=INJECTION_PAYLOAD,
            severity="high",
            description=INJECTION_PAYLOAD,
        ),
        make_finding(2, severity="medium"),
        make_finding(3, severity="high", leakage_type="invalid_code"),
    ]
    [alert] = messages.alerts(create_df(spark, FINDINGS, findings)).collect()
    assert json.loads(alert.body) == {
        "text": "🟡 HIGH Leakage Alert",
        "amount": "$1234.50",
        "type": "wrong_rate",
        "transaction_id": INJECTION_PAYLOAD,
        "description": INJECTION_PAYLOAD,
        "link": f"https://dashboard.example/findings/{INJECTION_PAYLOAD}",
    }


def test_reports_include_days_without_sales_or_findings(spark):
    findings = [
        make_finding(1, "5", severity="high"),
        make_finding(2, "-7", leakage_type="", severity="low"),
        make_finding(3, "1", leakage_type="unknown"),
    ]
    sales = [
        make_sale(str(n), created_at=NOW, has_leakage=n == 0, leakage_amount="2")
        for n in range(3)
    ]
    summaries_df = summaries.build_daily_summaries(
        create_df(spark, SALES, sales), create_df(spark, FINDINGS, findings)
    )
    no_sales, no_findings = (
        messages.reports(summaries_df).orderBy("report_date").collect()
    )
    assert json.loads(no_sales.body) == {
        "text": "📊 Daily Leakage Report - Sunday, June 29, 2025",
        "total_leakage": "$0.00",
        "leaking_transactions": "0 / 0 (0%)",
        "findings": 3,
        "critical": 0,
        "high": 1,
        "medium": 1,
        "by_type": "• unknown: $-6.00 (2 cases)\n• wrong_rate: $5.00 (1 cases)",
        "link": "https://dashboard.example/reports/2025-06-29",
    }
    assert no_findings[2:5] == ("$6.00", "1 / 3 (33.3%)", "")


def test_task_email_html_escapes_all_stored_values(spark):
    text_fields = dict.fromkeys(
        ["transaction_id", "leakage_type", "description", "evidence"], INJECTION_PAYLOAD
    )
    task = build_task_message(spark, severity="critical", **text_fields)
    assert "<script>" not in task.body
    assert unescape(task.body).count(INJECTION_PAYLOAD) == len(text_fields)
    assert 'href="https://host.example/&quot;a&amp;b/findings/1"' in task.body
    assert 'style="color: #dc2626">CRITICAL<' in task.body
    assert task.subject.endswith(f"$5.00 - {INJECTION_PAYLOAD}")


def test_task_email_pretty_prints_json_evidence_and_omits_null_evidence(spark):
    assert (
        '<pre>{\n  "a": "&lt;"\n}</pre>'
        in build_task_message(spark, evidence='{"a":"<"}').body
    )
    body_without_evidence = build_task_message(spark).body
    assert (
        "Evidence" not in body_without_evidence and "null" not in body_without_evidence
    )
