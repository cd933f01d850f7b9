"""DuckDB SQL equivalents of the queries in ``outboxes``, excluding message bodies."""

from tillwatch.plans.commission_sql import PENDING_FINDINGS
from tillwatch.plans.daily_sql import DAILY_LEAKAGE_BY_TYPE
from tillwatch.plans.shared_sql import ACTIVE_DAYS, build_daily_summaries_sql

ALERT_OUTBOX_FACTS = f"""
SELECT transaction_id, leakage_type,
       CASE severity WHEN 'critical' THEN '🔴 CRITICAL Leakage Alert'
                     ELSE '🟡 HIGH Leakage Alert' END AS subject,
       '$' || leakage_amount AS amount_text,
       'https://dashboard.example/findings/' || transaction_id AS link
FROM {PENDING_FINDINGS} WHERE severity IN ('critical', 'high')
"""

REPORT_OUTBOX_FACTS = f"""
SELECT report_date,
       '📊 Daily Leakage Report - ' || strftime(report_date, '%A, %B %-d, %Y') AS subject,
       '$' || total_leakage_amount AS total_text,
       transactions_with_leakage || ' / ' || total_transactions || ' ('
           || CASE total_transactions WHEN 0 THEN '0'
                                      ELSE leakage_percentage::DECIMAL(4,1)::VARCHAR END
           || '%)' AS share_text,
       coalesce(lines, '') AS type_lines
FROM {build_daily_summaries_sql(ACTIVE_DAYS)}
LEFT JOIN (SELECT report_date,
                  string_agg('• ' || leakage_type || ': $' || leakage_amount || ' ('
                             || finding_count || ' cases)', chr(10) ORDER BY leakage_type) AS lines
           FROM ({DAILY_LEAKAGE_BY_TYPE}) GROUP BY 1) USING (report_date)
"""

TASK_OUTBOX_FACTS = """
SELECT id AS finding_id, assigned_to AS recipient,
       '🎯 New Recovery Task: $' || leakage_amount || ' - ' || leakage_type AS subject,
       upper(severity) AS severity_label,
       CASE severity WHEN 'critical' THEN '#dc2626' WHEN 'high' THEN '#ea580c' ELSE '#65a30d' END
           AS severity_color,
       ifnull(description.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), '')
           AS description_html,
       'https://dashboard.example/findings/' || id AS link
FROM leakage_findings WHERE status = 'investigating' AND assigned_to IS NOT NULL
"""
