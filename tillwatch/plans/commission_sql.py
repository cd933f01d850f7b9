"""DuckDB SQL equivalents of the queries in ``commission``.

Queries whose names end in ``_FACTS`` omit free-text and JSON columns.
"""

from tillwatch.plans.shared_sql import (
    LATEST_PRICING_UPDATES,
    PENDING_SALES,
    REQUESTED_SALES,
    RUN_AT,
    build_commission_audit_sql,
    with_expected_commission,
    divide_half_up,
)

PENDING_FINDINGS = (
    f"(FROM {build_commission_audit_sql(PENDING_SALES)} WHERE leakage_type IS NOT NULL)"
)

COMMISSION_FINDINGS_FACTS = f"""
SELECT transaction_id, leakage_type, severity, leakage_amount, expected_amount, actual_amount
FROM {PENDING_FINDINGS}
"""

COMMISSION_EVIDENCE_FACTS = rf"""
SELECT transaction_id, leakage_type,
       shown_base || ' × ' || regexp_replace(base_take_rate::VARCHAR, '\.?0+$', '') || '% = $'
           || round(due, 2) AS calc_expected,
       shown_base || ' × '
           || coalesce(regexp_replace(commission_rate::VARCHAR, '\.?0+$', ''), 'null')
           || '% = $' || commission_amount AS calc_actual,
       '$' || leakage_amount AS calc_difference
FROM (SELECT *, regexp_replace(base::VARCHAR, '\.?0+$', '') AS shown_base FROM {PENDING_FINDINGS})
"""

COMMISSION_LOSS_BY_CATEGORY = f"""
SELECT category, leakage_type, count(*) AS finding_count,
       count(*) FILTER (severity IN ('critical', 'high')) AS serious_count,
       count(DISTINCT seller_id) AS sellers, sum(leakage_amount)::DECIMAL(18,2) AS leakage_amount
FROM {PENDING_FINDINGS} GROUP BY 1, 2 ORDER BY 6 DESC, 1, 2
"""

EXEMPT_SELLER_AUDIT = f"""
SELECT transaction_id, seller_id, leakage_type, severity, leakage_amount
FROM {build_commission_audit_sql(PENDING_SALES, tolerance="0.05")}
WHERE leakage_type IS NOT NULL AND seller_id NOT IN ('slr_sandbox', 'slr_showroom')
"""

CUSTOM_RULE_FINDINGS = f"""
WITH clean AS (
    SELECT *, coalesce(gross_amount > maximum_price, false) AS is_overpriced,
           (commission_amount + net_to_seller - gross_amount)::DECIMAL(10,2) AS overpaid
    FROM {build_commission_audit_sql(PENDING_SALES)}
    WHERE leakage_type IS NULL AND base_take_rate IS NOT NULL)
SELECT transaction_id, leakage_type, severity, leakage_amount, false AS is_custom
FROM {PENDING_FINDINGS}
UNION ALL
SELECT transaction_id, 'overpriced', 'high', 0.00, true FROM clean WHERE is_overpriced
UNION ALL
SELECT transaction_id, 'overpaid_seller', 'low', overpaid, true
FROM clean WHERE NOT is_overpriced AND overpaid > 0
"""


def _legacy_findings_sql(sales_relation: str) -> str:
    return f"""
WITH gaps AS (
    SELECT s.*, r.id AS rule_id, base_take_rate, minimum_price,
           gross_amount::DECIMAL(20,2) * base_take_rate * 0.01 AS due,
           due - commission_amount AS gap
    FROM {sales_relation} s
    JOIN (FROM pricing_rules WHERE is_active QUALIFY id = min(id) OVER (PARTITION BY category)) r
         USING (category))
SELECT id AS transaction_id, rule_id,
       CASE WHEN commission_amount = 0 THEN 'missing_commission'
            WHEN coalesce(commission_rate, 0) < base_take_rate THEN 'wrong_rate'
            WHEN gross_amount < coalesce(minimum_price, 0) THEN 'underpriced' END AS leakage_type,
       CASE WHEN leakage_type IS NULL THEN 'low'
            WHEN leakage_type = 'missing_commission' THEN 'critical'
            WHEN leakage_type = 'wrong_rate' AND gap > 50 THEN 'high' ELSE 'medium' END AS severity,
       round(gap, 2)::DECIMAL(10,2) AS leakage_amount,
       round(due, 2)::DECIMAL(10,2) AS expected_amount, commission_amount AS actual_amount
FROM gaps WHERE gap > 0.01
"""


COMMISSION_FINDINGS_AS_CODED = _legacy_findings_sql(PENDING_SALES)

COMMISSION_LOGIC_DIFFERENCES = f"""
SELECT CASE WHEN o.rule_id IS NULL THEN 'clean' ELSE ifnull(o.leakage_type, 'unexplained') END
           AS old_verdict,
       ifnull(n.leakage_type, 'clean') AS new_verdict, count(*) AS sales,
       sum(ifnull(o.leakage_amount, 0))::DECIMAL(18,2) AS old_amount,
       sum(n.leakage_amount)::DECIMAL(18,2) AS new_amount
FROM {build_commission_audit_sql("stored_transactions")} n
LEFT JOIN ({_legacy_findings_sql("stored_transactions")}) o USING (transaction_id)
GROUP BY 1, 2
"""

MISCALCULATED_COMMISSIONS = f"""
SELECT transaction_id, seller_id, commission_rate AS stated_rate, base_take_rate AS expected_rate,
       {divide_half_up("100 * commission_amount", "base", 2, "DECIMAL(5,2)")} AS effective_rate,
       leakage_amount, severity
FROM {PENDING_FINDINGS}
WHERE leakage_type = 'wrong_rate' AND (commission_rate IS NULL OR commission_rate >= base_take_rate)
"""

COMMISSION_VALIDATION_JOB = f"""
SELECT transaction_id, leakage_type IS NOT NULL AS has_leakage, leakage_type, severity,
       leakage_amount, round(due, 2)::DECIMAL(10,2) AS expected_commission,
       base_take_rate AS expected_rate
FROM {build_commission_audit_sql(REQUESTED_SALES)}
"""

COMMISSION_SHORTFALLS = """
SELECT s.id, seller_id, category, gross_amount, commission_amount, base_take_rate AS expected_rate,
       (gross_amount::DECIMAL(20,2) * base_take_rate * 0.01)::DECIMAL(18,6) AS expected_commission,
       (expected_commission - commission_amount)::DECIMAL(18,6) AS shortfall
FROM stored_transactions s JOIN pricing_rules USING (category, product_type)
WHERE shortfall > 0.01 ORDER BY shortfall DESC, s.id
"""

PRICING_RULE_GAPS = f"""
SELECT category, product_type,
       CASE WHEN count(r.id) > 0 THEN 'inactive_rule' ELSE 'no_rule' END AS reason,
       count(*) AS total_transactions, count(DISTINCT seller_id) AS sellers,
       sum(gross_amount)::DECIMAL(18,2) AS gross_amount,
       sum(commission_amount)::DECIMAL(18,2) AS commission_amount,
       {divide_half_up("100 * sum(commission_amount)", "sum(gross_amount)", 2, "DECIMAL(18,2)")}
           AS effective_rate
FROM stored_transactions LEFT JOIN pricing_rules r USING (category, product_type)
WHERE is_active IS NOT TRUE GROUP BY 1, 2
"""

TOLERANCE_SENSITIVITY = f"""
SELECT category, gap_tolerance, count(*) AS audited_transactions,
       count(*) FILTER (gap > gap_tolerance) AS leaking_transactions,
       round(coalesce(sum(gap) FILTER (gap > gap_tolerance), 0), 2)::DECIMAL(18,2) AS leakage_amount
FROM (SELECT category, gap, unnest([0.001, 0.010, 0.050]) AS gap_tolerance
      FROM {with_expected_commission("stored_transactions")} WHERE base_take_rate IS NOT NULL)
GROUP BY 1, 2
"""

_EDITED_RULES = f"(SELECT *, NULL AS maximum_price FROM {LATEST_PRICING_UPDATES})"

PRICING_CHANGE_IMPACT = f"""
SELECT e.category, e.product_type, count(b.transaction_id) AS total_transactions,
       count(b.leakage_type) AS findings_before, count(a.leakage_type) AS findings_after,
       coalesce(sum(b.leakage_amount), 0)::DECIMAL(18,2) AS leakage_before,
       coalesce(sum(a.leakage_amount), 0)::DECIMAL(18,2) AS leakage_after,
       count(a.leakage_type) FILTER (b.leakage_type IS NULL) AS newly_flagged,
       count(b.leakage_type) FILTER (a.leakage_type IS NULL) AS newly_cleared
FROM {LATEST_PRICING_UPDATES} e
LEFT JOIN {build_commission_audit_sql("stored_transactions")} b USING (category, product_type)
LEFT JOIN {build_commission_audit_sql("stored_transactions", _EDITED_RULES)} a USING (transaction_id)
GROUP BY 1, 2
"""

FREE_TRIAL_CONVERSIONS = f"""
WITH payments AS (
    SELECT buyer_id, seller_id, created_at, min(id) AS id FROM stored_transactions
    WHERE gross_amount > 0 AND created_at IS NOT NULL GROUP BY ALL)
SELECT t.id AS transaction_id, t.seller_id, t.buyer_id,
       ({RUN_AT}::DATE - t.created_at::DATE)::INTEGER AS days_since,
       p.id IS NOT NULL AS converted, p.id AS paid_transaction_id, p.created_at AS paid_at
FROM (FROM stored_transactions WHERE is_free_trial AND gross_amount = 0) t
ASOF LEFT JOIN payments p
     ON t.buyer_id = p.buyer_id AND t.seller_id = p.seller_id AND t.created_at < p.created_at
"""

RATE_HISTORY_AUDIT = f"""
WITH entries AS (
    FROM pricing_rate_history
    QUALIFY history_id = max(history_id) OVER (PARTITION BY category, product_type, valid_from)),
in_force AS (
    SELECT id, h.base_take_rate AS rate
    FROM (FROM stored_transactions WHERE created_at IS NOT NULL) s ASOF JOIN entries h
         ON s.category = h.category AND s.product_type = h.product_type
        AND s.created_at >= h.valid_from),
gaps AS (
    SELECT transaction_id, coalesce(rate, base_take_rate) AS rate_then, base_take_rate AS rate_now,
           base::DECIMAL(20,2) * rate_then * 0.01 - commission_amount AS gap_then, gap,
           transaction_id IN (
               SELECT transaction_id FROM leakage_findings
               WHERE leakage_type IN ('missing_commission', 'wrong_rate')) AS has_finding
    FROM {with_expected_commission("stored_transactions")} LEFT JOIN in_force ON id = transaction_id
    WHERE base_take_rate IS NOT NULL)
SELECT transaction_id, rate_then, rate_now,
       if(gap_then > 0.01, round(gap_then, 2), 0)::DECIMAL(10,2) AS shortfall_then,
       if(gap > 0.01, round(gap, 2), 0)::DECIMAL(10,2) AS shortfall_now,
       has_finding,
       CASE WHEN gap_then <= 0.01 THEN 'rate_raised_since' WHEN has_finding THEN 'reported'
            WHEN transaction_id IN (SELECT id FROM {PENDING_SALES}) THEN 'pending'
            ELSE 'missed' END AS verdict
FROM gaps WHERE greatest(gap_then, gap) > 0.01
"""
