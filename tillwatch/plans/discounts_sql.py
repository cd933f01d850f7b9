"""DuckDB SQL equivalents of the queries in ``discounts``."""

from tillwatch.plans.shared_sql import (
    DISCOUNT_TYPES,
    MISUSE_TYPES,
    PENDING_SALES,
    REQUESTED_DISCOUNT_USES,
    RUN_AT,
    discount_issues,
    divide_half_up,
    build_discount_uses_sql,
)

DISCOUNT_FINDINGS = f"""
SELECT transaction_id, leakage_type, discount_code, severity, leakage_amount
FROM {discount_issues(build_discount_uses_sql(PENDING_SALES))}
"""

PARSE_DISCOUNT_REQUESTS = f"SELECT * EXCLUDE (used_at) FROM {REQUESTED_DISCOUNT_USES}"

DISCOUNT_REQUEST_VERDICTS = f"""
SELECT request_id, transaction_id, discount_code, issues IS NOT NULL AS has_discount_issues,
       coalesce(issues, '') AS issues, coalesce(amount, 0)::DECIMAL(18,2) AS total_discount_leakage,
       gross_amount AS transaction_amount
FROM {REQUESTED_DISCOUNT_USES}
LEFT JOIN (SELECT request_id, sum(leakage_amount) AS amount,
                  string_agg(leakage_type, ','
                             ORDER BY list_position([{DISCOUNT_TYPES}], leakage_type)) AS issues
           FROM {discount_issues(REQUESTED_DISCOUNT_USES)} GROUP BY 1) USING (request_id)
"""

DISCOUNT_ISSUES_AS_CODED = f"""
WITH matched AS (
    SELECT request_id, transaction_id, r.*, coalesce(gross_amount, 0)::DECIMAL(20,2) AS gross,
           gross - coalesce(net_to_seller, 0) - coalesce(commission_amount, 0)
               - CASE discount_type WHEN 'percentage' THEN gross * discount_value * 0.01
                                    ELSE discount_value END AS excess
    FROM {REQUESTED_DISCOUNT_USES} LEFT JOIN discount_rules r ON discount_code = code AND is_active)
SELECT request_id, 'incorrect_discount_amount' AS leakage_type, transaction_id,
       CASE WHEN excess > 10 THEN 'high' ELSE 'medium' END AS severity,
       round(greatest(excess, 0), 2)::DECIMAL(18,2) AS leakage_amount
FROM matched WHERE abs(excess) > 0.01
UNION ALL
SELECT request_id, 'invalid_code', transaction_id, 'high', 0.00 FROM matched WHERE code IS NULL
UNION ALL
SELECT request_id, 'expired_code', transaction_id, 'high', 0.00 FROM matched
WHERE code IS NOT NULL AND (valid_from > {RUN_AT} OR valid_until < {RUN_AT} OR valid_until IS NULL)
UNION ALL
SELECT request_id, 'exceeded_uses', transaction_id, 'medium', 0.00 FROM matched
WHERE code IS NOT NULL AND coalesce(current_uses, 0) >= coalesce(max_uses, 0)
UNION ALL
SELECT request_id, 'below_minimum', transaction_id, 'medium', 0.00 FROM matched
WHERE code IS NOT NULL AND gross < coalesce(minimum_purchase, 0)
"""

DISCOUNT_VALIDATION_JOB = f"""
SELECT transaction_id, leakage_type, request_id, discount_code, severity, leakage_amount,
       'detected' AS status, received_at AS created_at
FROM {discount_issues(REQUESTED_DISCOUNT_USES)}
ANTI JOIN leakage_findings USING (transaction_id, leakage_type)
WHERE transaction_id IN (SELECT id FROM stored_transactions)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, leakage_type ORDER BY received_at, request_id) = 1
"""

_NUMBERED_USES = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY discount_code ORDER BY sold_at NULLS LAST, transaction_id) AS use_number
    FROM {build_discount_uses_sql("stored_transactions")})"""

DISCOUNT_RUNNING_USAGE = f"""
SELECT transaction_id, discount_code, use_number,
       coalesce(current_uses, 0) + use_number - 1 AS prior_uses, max_uses,
       max_uses IS NOT NULL AND prior_uses >= max_uses AS exceeded
FROM {_NUMBERED_USES} JOIN discount_rules ON discount_code = code
"""

DISCOUNT_FINDINGS_BY_RUNNING_USAGE = f"""
SELECT transaction_id, leakage_type, discount_code, severity, leakage_amount, use_number
FROM {discount_issues(_NUMBERED_USES, counter="coalesce(current_uses, 0) + use_number - 1")}
"""

DISCOUNT_USAGE_SUMMARY = f"""
SELECT code, discount_type, discount_value, current_uses, max_uses,
       {divide_half_up("100 * current_uses::BIGINT", "max_uses", 1, "DECIMAL(18,1)")} AS usage_percentage,
       valid_until,
       CASE WHEN valid_until < {RUN_AT} THEN 'Expired'
            WHEN current_uses >= max_uses THEN 'Maxed Out' ELSE 'Active' END AS status
FROM discount_rules ORDER BY current_uses DESC NULLS LAST, code
"""

INVALID_DISCOUNT_TRANSACTIONS = f"""
SELECT f.id AS finding_id, transaction_id, discount_code, gross_amount, leakage_type, description,
       s.created_at
FROM leakage_findings f JOIN stored_transactions s ON s.id = transaction_id
WHERE leakage_type IN ({MISUSE_TYPES}) AND discount_code IS NOT NULL
ORDER BY s.created_at DESC NULLS LAST, f.id
"""

DISCOUNT_COST_BY_CODE = """
SELECT discount_code, count(code) > 0 AS has_rule, count(*) AS uses,
       count(DISTINCT buyer_id) AS buyers,
       sum(gross_amount - net_to_seller - commission_amount)::DECIMAL(18,2) AS discount_given,
       round(sum(CASE discount_type
                 WHEN 'percentage' THEN gross_amount::DECIMAL(20,2) * discount_value * 0.01
                 ELSE discount_value END), 2)::DECIMAL(18,2) AS discount_due
FROM stored_transactions LEFT JOIN discount_rules ON discount_code = code
WHERE discount_code IS NOT NULL GROUP BY 1
"""

DISCOUNT_ABUSE_RINGS = f"""
WITH RECURSIVE links AS (
    SELECT buyer_id, seller_id, count(*) AS sales FROM stored_transactions
    WHERE id IN (SELECT transaction_id FROM leakage_findings
                 WHERE leakage_type IN ({DISCOUNT_TYPES}))
    GROUP BY 1, 2 HAVING count(*) >= 2),
reachable(origin, seller_id) AS (
    SELECT seller_id, seller_id FROM links
    UNION
    SELECT origin, onward.seller_id
    FROM reachable JOIN links USING (seller_id) JOIN links onward USING (buyer_id)
    WHERE onward.seller_id > origin),
ringed AS (
    FROM links
    JOIN (SELECT seller_id, min(origin) AS ring_id FROM reachable GROUP BY 1) USING (seller_id))
SELECT member_role, member_id, ring_id, ring_members, ring_sales
FROM (SELECT 'buyer' AS member_role, buyer_id AS member_id, ring_id FROM ringed
      UNION
      SELECT 'seller', seller_id, ring_id FROM ringed)
JOIN (SELECT ring_id, count(DISTINCT buyer_id) + count(DISTINCT seller_id) AS ring_members,
             sum(sales)::BIGINT AS ring_sales
      FROM ringed GROUP BY 1) USING (ring_id)
"""
