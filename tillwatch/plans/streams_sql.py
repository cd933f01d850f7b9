"""DuckDB SQL equivalents of the queries in ``streams``."""

from tillwatch.plans.shared_sql import (
    ACTIVE_DAYS,
    COMMISSION_TYPES,
    NEW_SALES,
    REQUESTED_SALES,
    REQUESTED_DISCOUNT_USES,
    SALE_COLUMNS,
    build_commission_audit_sql,
    discount_issues,
    build_findings_sql,
    build_daily_summaries_sql,
)

STREAM_TRANSACTION_CAPTURE = f"SELECT id, {SALE_COLUMNS}, created_at FROM {NEW_SALES}"

STREAM_COMMISSION_AUDIT = f"""
SELECT transaction_id, leakage_type, severity, leakage_amount, expected_amount, actual_amount,
       (severity IN ('critical', 'high'))::BIGINT AS alerts
FROM {build_commission_audit_sql(REQUESTED_SALES)}
ANTI JOIN leakage_findings USING (transaction_id, leakage_type)
WHERE leakage_type IS NOT NULL
"""

STREAM_DISCOUNT_AUDIT = f"""
SELECT request_id, leakage_type, transaction_id, discount_code, severity, leakage_amount,
       received_at
FROM {discount_issues(REQUESTED_DISCOUNT_USES)}
"""

STREAM_LIVE_AUDIT = f"""
WITH captured AS MATERIALIZED {NEW_SALES}
SELECT id, created_at, count(leakage_type) AS finding_count, finding_count > 0 AS has_leakage,
       coalesce(sum(leakage_amount), 0)::DECIMAL(18,2) AS leakage_amount,
       count(*) FILTER (leakage_type IN ({COMMISSION_TYPES}) AND severity != 'medium') > 0
           AS needs_alert
FROM captured LEFT JOIN {build_findings_sql("captured")} ON id = transaction_id GROUP BY 1, 2
"""

STREAM_DAILY_TOTALS = f"""
SELECT report_date, total_transactions, transactions_with_leakage, leakage_percentage,
       total_leakage_amount
FROM {build_daily_summaries_sql(ACTIVE_DAYS)} WHERE total_transactions > 0
"""

STREAM_DISCOUNT_USAGE = """
SELECT code, count(*) AS new_uses, max(counter) AS total_uses, max_uses,
       count(*) FILTER (counter > max_uses) AS uses_over_cap, max(created_at) AS last_used_at
FROM (SELECT code, max_uses, s.created_at,
             coalesce(current_uses, 0) + row_number() OVER (PARTITION BY code) AS counter
      FROM stored_transactions s JOIN discount_rules ON discount_code = code)
GROUP BY code, max_uses
"""

STREAM_CHAINED_AUDIT_JOB = f"""
WITH sales AS MATERIALIZED (
    SELECT created_at, discount_code, has_leakage, leakage_amount, 1 AS is_new, finding_count,
           needs_alert
    FROM ({STREAM_LIVE_AUDIT}) JOIN (SELECT id, discount_code FROM {NEW_SALES}) USING (id)
    UNION ALL
    SELECT created_at, discount_code, has_leakage, leakage_amount, 0, 0, false
    FROM stored_transactions)
SELECT 'day' AS counter, created_at::DATE::VARCHAR AS counter_key, count(*) AS total_transactions,
       sum(is_new)::BIGINT AS new_transactions, sum(finding_count)::BIGINT AS new_findings,
       count(*) FILTER (needs_alert) AS new_alerts,
       count(*) FILTER (has_leakage) AS transactions_with_leakage,
       coalesce(sum(leakage_amount), 0)::DECIMAL(18,2) AS total_leakage_amount,
       NULL::BIGINT AS total_uses, NULL::BIGINT AS uses_over_cap
FROM sales WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'code', code, count(*), sum(is_new)::BIGINT, sum(finding_count)::BIGINT,
       count(*) FILTER (needs_alert), NULL, NULL, max(counter), count(*) FILTER (counter > max_uses)
FROM (SELECT *, coalesce(current_uses, 0) + row_number() OVER (PARTITION BY code) AS counter
      FROM sales JOIN discount_rules ON discount_code = code)
GROUP BY code
"""
