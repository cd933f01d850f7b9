"""DuckDB SQL equivalents of the queries in ``audits``."""

from tillwatch.plans.shared_sql import (
    COMMISSION_TYPES,
    DISCOUNT_TYPES,
    DEDUPLICATED_PAYLOADS,
    DEDUPLICATED_FINDINGS,
    PAYLOADS,
    PENDING_SALES,
    REQUESTED_SALES,
    REQUESTED_DISCOUNT_USES,
    RUN_AT,
    SALE_COLUMNS,
    TEAM_SIZE,
    ROUND_ROBIN_ASSIGNEES,
    build_commission_audit_sql,
    discount_issues,
    build_findings_sql,
    with_expected_commission,
)

BACKLOG_AUDIT_JOB = f"""
SELECT transaction_id AS id, count(leakage_type) AS finding_count, finding_count > 0 AS has_leakage,
       coalesce(sum(leakage_amount), 0)::DECIMAL(18,2) AS leakage_amount,
       round(due, 2)::DECIMAL(10,2) AS expected_commission, base_take_rate AS expected_rate,
       {RUN_AT} AS processed_at
FROM {with_expected_commission(PENDING_SALES)} LEFT JOIN {build_findings_sql(PENDING_SALES)} USING (transaction_id)
GROUP BY transaction_id, due, base_take_rate
"""

APPEND_NEW_FINDINGS = f"""
SELECT *, 'detected' AS status, {RUN_AT} AS created_at
FROM {build_findings_sql(PENDING_SALES)} ANTI JOIN leakage_findings USING (transaction_id, leakage_type)
"""

END_TO_END_AUDIT_JOB = f"""
WITH captured AS MATERIALIZED {DEDUPLICATED_PAYLOADS},
queued AS (
    SELECT f.*, seller_id, created_at::DATE AS report_date,
           row_number() OVER (
               ORDER BY leakage_amount DESC, created_at, transaction_id, leakage_type) - 1 AS place
    FROM {build_findings_sql("captured")} f JOIN captured ON id = transaction_id)
SELECT transaction_id, leakage_type, seller_id, severity, leakage_amount,
       CASE WHEN place < 20 THEN 'investigating' ELSE 'detected' END AS status,
       CASE WHEN place < 20 THEN email END AS assigned_to, report_date, day_transactions,
       (sum(leakage_amount) OVER (PARTITION BY report_date))::DECIMAL(18,2) AS day_leakage_amount
FROM queued
JOIN {ROUND_ROBIN_ASSIGNEES} ON turn = place % {TEAM_SIZE}
JOIN (SELECT created_at::DATE AS report_date, count(*) AS day_transactions
      FROM captured GROUP BY 1) USING (report_date)
"""

REAUDIT_DRIFT = f"""
WITH processed AS (FROM stored_transactions WHERE processed_at IS NOT NULL),
stored AS (
    FROM {DEDUPLICATED_FINDINGS}
    WHERE leakage_type IN ({COMMISSION_TYPES}, {DISCOUNT_TYPES})
      AND transaction_id IN (SELECT id FROM processed))
SELECT transaction_id, leakage_type,
       CASE WHEN stored.id IS NULL THEN 'missed'
            WHEN fresh.severity IS NULL THEN 'no_longer_found' ELSE 'amount_changed' END AS drift,
       stored.leakage_amount AS stored_amount, fresh.leakage_amount AS current_amount
FROM stored FULL JOIN {build_findings_sql("processed")} fresh USING (transaction_id, leakage_type)
WHERE stored.leakage_amount IS DISTINCT FROM fresh.leakage_amount
"""

COMBINED_VALIDATION_JOB = f"""
WITH uses AS MATERIALIZED {REQUESTED_DISCOUNT_USES},
losses AS (
    FROM (SELECT transaction_id, leakage_type, leakage_amount::DECIMAL(18,2) AS amount, 0 AS turn
          FROM {DEDUPLICATED_FINDINGS}
          UNION ALL
          SELECT transaction_id, leakage_type, leakage_amount, 1
          FROM {build_commission_audit_sql(REQUESTED_SALES)} WHERE leakage_type IS NOT NULL
          UNION ALL
          SELECT transaction_id, leakage_type, leakage_amount,
                 row_number() OVER (ORDER BY received_at, request_id)
          FROM {discount_issues("uses")})
    QUALIFY turn = min(turn) OVER (PARTITION BY transaction_id, leakage_type))
SELECT id, count(amount) AS finding_count,
       finding_count > 0 OR coalesce(s.has_leakage, false) AS has_leakage,
       coalesce(sum(amount), if(s.has_leakage, s.leakage_amount, 0), 0)::DECIMAL(18,2)
           AS leakage_amount
FROM stored_transactions s LEFT JOIN losses ON id = transaction_id
WHERE id IN (SELECT transaction_id FROM uses UNION SELECT transaction_id FROM validation_requests)
GROUP BY id, s.has_leakage, s.leakage_amount
"""

RESENT_SALES_JOB = f"""
WITH last_sent AS MATERIALIZED (
    SELECT *, received_at AS created_at FROM {PAYLOADS} WHERE violations = ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, post_id DESC, item_index DESC) = 1),
replaced AS (
    SELECT id, {SALE_COLUMNS} IS TRUE FROM stored_transactions
    EXCEPT SELECT id, {SALE_COLUMNS} FROM last_sent),
resent AS MATERIALIZED (
    SELECT last_sent.*, replaced.gross_amount AS previous_gross_amount
    FROM last_sent JOIN replaced USING (id))
SELECT id, previous_gross_amount, gross_amount, commission_amount, net_to_seller, created_at,
       count(leakage_type) AS finding_count, finding_count > 0 AS has_leakage,
       coalesce(sum(leakage_amount), 0)::DECIMAL(18,2) AS leakage_amount,
       (SELECT count(*) FROM leakage_findings f WHERE f.transaction_id = resent.id)
           AS removed_findings,
       count(*) FILTER (leakage_type IN ({COMMISSION_TYPES}) AND severity != 'medium') AS alerts
FROM resent LEFT JOIN {build_findings_sql("resent")} ON id = transaction_id GROUP BY 1, 2, 3, 4, 5, 6
"""
