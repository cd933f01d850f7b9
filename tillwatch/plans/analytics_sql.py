"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``analytics``."""

from tillwatch.plans.shared_sql import RUN_AT, divide_half_up


def _severity_sql(high_threshold: int, medium_threshold: int) -> str:
    return f"""CASE WHEN leakage_type = 'missing_commission' THEN 'critical'
        WHEN leakage_amount > {high_threshold} THEN 'high'
        WHEN leakage_amount > {medium_threshold} THEN 'medium'
        WHEN leakage_type IN ('underpriced', 'free_trial_unpaid', 'invalid_code', 'expired_code',
                              'exceeded_uses', 'below_minimum') THEN 'medium'
        ELSE 'low' END"""


def _financial_impact_sql(sales_relation: str) -> str:
    return f"""
WITH sums AS (
    SELECT coalesce(sum(gross_amount), 0)::DECIMAL(18,2) AS gross,
           coalesce(sum(commission_amount), 0)::DECIMAL(18,2) AS commission,
           coalesce(sum(leakage_amount), 0)::DECIMAL(18,2) AS leakage
    FROM {sales_relation}),
found AS (FROM leakage_findings WHERE transaction_id IN (SELECT id FROM stored_transactions))
SELECT (SELECT count(*) FROM stored_transactions) AS total_transactions,
       (SELECT count(*) FROM stored_transactions WHERE has_leakage) AS transactions_with_issues,
       gross AS total_gross_revenue, commission AS total_commission_collected,
       leakage AS total_leakage_identified,
       {divide_half_up("100 * leakage", "gross", 2, "DECIMAL(18,2)")} AS leakage_as_percent_of_revenue,
       (SELECT count(*) FROM found) AS total_findings_created,
       (SELECT count(*) FROM found WHERE status = 'recovered') AS findings_recovered,
       (SELECT coalesce(sum(leakage_amount), 0)::DECIMAL(18,2)
        FROM found WHERE status = 'recovered') AS amount_recovered
FROM sums
"""


FINDINGS_BY_SEVERITY = """
SELECT severity, count(*) AS finding_count, sum(amount)::DECIMAL(18,2) AS total_leakage,
       avg(amount)::DOUBLE AS avg_leakage, min(amount) AS min_leakage, max(amount) AS max_leakage
FROM (SELECT severity, leakage_amount AS amount FROM leakage_findings)
GROUP BY 1 ORDER BY list_position(['critical', 'high', 'medium', 'low'], severity)
"""

FINDINGS_BY_TYPE = """
SELECT leakage_type, count(*) AS occurrences, sum(leakage_amount)::DECIMAL(18,2) AS total_amount,
       avg(leakage_amount)::DOUBLE AS avg_amount
FROM leakage_findings GROUP BY 1 ORDER BY 3 DESC, 1
"""

FINDINGS_BY_TYPE_AND_SEVERITY = """
SELECT leakage_type, severity, count(*) AS finding_count,
       count(*) FILTER (regexp_matches(transaction_id, '^(test|assign).', 's'))
           AS test_finding_count
FROM leakage_findings GROUP BY 1, 2
"""

SEVERITY_REGRADE = f"""
SELECT id AS finding_id, severity AS stored_severity, {_severity_sql(50, 10)} AS standard_severity,
       {_severity_sql(100, 25)} AS relaxed_severity
FROM leakage_findings
"""

LEAKING_TRANSACTIONS = """
SELECT id, category, gross_amount, commission_amount, commission_rate, leakage_amount,
       (SELECT count(*) FROM leakage_findings WHERE transaction_id = s.id) AS finding_count
FROM stored_transactions s WHERE has_leakage ORDER BY leakage_amount DESC NULLS LAST, id
"""

LEAKAGE_BY_CATEGORY = f"""
SELECT category, count(*) AS total_transactions,
       count(*) FILTER (has_leakage) AS transactions_with_leakage,
       {divide_half_up("100 * transactions_with_leakage", "count(*)", 2, "DECIMAL(5,2)")}
           AS leakage_percentage,
       sum(leakage_amount)::DECIMAL(18,2) AS total_leakage_amount
FROM stored_transactions GROUP BY 1 ORDER BY 4 DESC, 1
"""

RECENT_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY created_at DESC, id))::INTEGER AS recency_rank, id, seller_id,
       category, gross_amount, commission_amount, has_leakage, created_at
FROM stored_transactions WHERE created_at >= {RUN_AT} - INTERVAL 1 DAY QUALIFY recency_rank <= 20
"""

TOP_LEAKING_SELLERS = f"""
SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, seller_id))::INTEGER AS seller_rank,
       seller_id, sales AS total_transactions, leaking AS transactions_with_leakage,
       {divide_half_up("100 * leaking", "sales", 1, "DECIMAL(4,1)")} AS leakage_rate,
       amount::DECIMAL(18,2) AS total_leakage
FROM (SELECT seller_id, count(*) AS sales, count(*) FILTER (has_leakage) AS leaking,
             sum(leakage_amount) AS amount
      FROM stored_transactions GROUP BY 1)
WHERE leaking > 0 QUALIFY seller_rank <= 10
"""

FINANCIAL_IMPACT = _financial_impact_sql("stored_transactions")

FINANCIAL_IMPACT_AS_CODED = _financial_impact_sql(
    "stored_transactions LEFT JOIN (SELECT transaction_id AS id FROM leakage_findings) USING (id)"
)
