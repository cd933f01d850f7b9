"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from tillwatch.plans.shared_sql import (
    LATEST_PRICING_UPDATES,
    DEDUPLICATED_FINDINGS,
    RUN_AT,
    VALID_PRICING_UPDATES,
)

VALID_DISCOUNT_UPDATES = """(
    SELECT * FROM discount_rule_updates
    WHERE length(code) <= 50 AND discount_value >= 0
      AND (discount_type = 'fixed_amount'
           OR discount_type = 'percentage' AND discount_value <= 100))"""

UPSERT_PRICING_RULES = f"""
SELECT category, product_type, e.base_take_rate, e.minimum_price, maximum_price, e.is_active,
       if(id IS NULL, {RUN_AT}, created_at) AS created_at, {RUN_AT} AS updated_at,
       if(id IS NULL, 'inserted', 'updated') AS outcome
FROM {LATEST_PRICING_UPDATES} e LEFT JOIN pricing_rules USING (category, product_type)
UNION ALL BY NAME
SELECT * EXCLUDE (id), 'untouched' AS outcome
FROM pricing_rules ANTI JOIN {VALID_PRICING_UPDATES} USING (category, product_type)
"""

UPSERT_DISCOUNT_RULES = f"""
SELECT e.* EXCLUDE (update_id), if(id IS NULL, {RUN_AT}, created_at) AS created_at,
       if(id IS NULL, 'inserted', 'updated') AS outcome
FROM (FROM {VALID_DISCOUNT_UPDATES} QUALIFY update_id = max(update_id) OVER (PARTITION BY code)) e
LEFT JOIN discount_rules r ON e.code = r.code
UNION ALL BY NAME
SELECT * EXCLUDE (id), 'untouched' AS outcome
FROM discount_rules ANTI JOIN {VALID_DISCOUNT_UPDATES} USING (code)
"""

RESET_DISCOUNT_USAGE = """
SELECT code, current_uses AS previous_uses,
       if(starts_with(code, 'TEST'), 0, current_uses) AS current_uses,
       starts_with(code, 'TEST') AS was_reset
FROM discount_rules
"""

ORPHANED_FINDINGS = """
SELECT id AS finding_id, transaction_id, leakage_type, created_at
FROM leakage_findings WHERE transaction_id NOT IN (SELECT id FROM stored_transactions)
"""

FLAGGED_WITHOUT_FINDINGS = """
SELECT id, category, gross_amount, leakage_amount, 0::BIGINT AS finding_count
FROM stored_transactions
WHERE has_leakage AND id NOT IN (SELECT transaction_id FROM leakage_findings)
"""

INACTIVE_RULES_IN_USE = f"""
SELECT category, product_type, count(*) AS recent_transactions
FROM stored_transactions
SEMI JOIN (FROM pricing_rules WHERE NOT is_active) USING (category, product_type)
WHERE created_at >= {RUN_AT} - INTERVAL 7 DAYS GROUP BY 1, 2
"""

STORE_SETUP_JOB = f"""
WITH orphans AS (SELECT count(*) FROM ({ORPHANED_FINDINGS}))
SELECT 'pricing_rules' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (FROM pricing_rule_updates EXCEPT FROM {VALID_PRICING_UPDATES}))
           AS rejected_count
FROM ({UPSERT_PRICING_RULES})
UNION ALL
SELECT 'discount_rules', count(*),
       (SELECT count(*) FROM (FROM discount_rule_updates EXCEPT FROM {VALID_DISCOUNT_UPDATES}))
FROM ({UPSERT_DISCOUNT_RULES})
UNION ALL
SELECT 'stored_transactions', count(*), 0 FROM stored_transactions
UNION ALL
SELECT 'leakage_findings', count(*) - (FROM orphans), (FROM orphans) FROM leakage_findings
UNION ALL
SELECT 'daily_leakage_summary', count(*), 0 FROM daily_leakage_summary
"""

_TABLES = (
    "pricing_rules",
    "discount_rules",
    "stored_transactions",
    "leakage_findings",
    "daily_leakage_summary",
)

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _TABLES
)

HEALTH_CHECK_JOB = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS row_count FROM {source_sql}"
    for name, source_sql in {
        **{name: name for name in _TABLES},
        "pending_transactions": "stored_transactions WHERE processed_at IS NULL",
        "detected_findings": "leakage_findings WHERE status = 'detected'",
        "orphaned_findings": f"({ORPHANED_FINDINGS})",
        "flagged_without_findings": f"({FLAGGED_WITHOUT_FINDINGS})",
        "inactive_rules_in_use": f"({INACTIVE_RULES_IN_USE})",
    }.items()
)

PURGE_TEST_DATA_JOB = """
FROM (SELECT 'stored_transactions' AS table_name, id AS record_id, id AS transaction_id
      FROM stored_transactions
      UNION ALL
      SELECT 'leakage_findings', id::VARCHAR, transaction_id FROM leakage_findings)
WHERE regexp_matches(transaction_id, '^(test|sample).', 's')
"""

RETENTION_ARCHIVE_JOB = f"""
SELECT 'leakage_findings' AS table_name, id, created_at::DATE AS record_date,
       leakage_amount::DECIMAL(18,2) AS amount
FROM leakage_findings
WHERE status IN ('recovered', 'written_off') AND created_at < {RUN_AT} - INTERVAL 90 DAYS
UNION ALL
SELECT 'daily_leakage_summary', id, report_date, total_leakage_amount
FROM daily_leakage_summary WHERE {RUN_AT}::DATE - report_date > 90
"""

LEAKAGE_MARK_REPAIR = f"""
SELECT id, has_leakage AS previous_has_leakage, leakage_amount AS previous_leakage_amount,
       found AS has_leakage, amount AS leakage_amount
FROM (SELECT s.id, s.has_leakage, s.leakage_amount, count(f.id) > 0 AS found,
             coalesce(sum(f.leakage_amount), 0)::DECIMAL(18,2) AS amount
      FROM stored_transactions s LEFT JOIN {DEDUPLICATED_FINDINGS} f ON s.id = transaction_id
      WHERE processed_at IS NOT NULL GROUP BY 1, 2, 3) marks
WHERE marks.has_leakage IS DISTINCT FROM found OR marks.leakage_amount IS DISTINCT FROM amount
"""

DUPLICATE_FINDINGS = f"""
SELECT f.id AS finding_id, o.id AS original_finding_id, transaction_id, leakage_type,
       f.leakage_amount, f.status, f.leakage_amount = o.leakage_amount AS same_amount
FROM leakage_findings f JOIN {DEDUPLICATED_FINDINGS} o USING (transaction_id, leakage_type)
WHERE f.id > o.id
"""

ACTIVE_RULES = """
SELECT 'pricing' AS rule_kind, id AS rule_id, category, product_type, base_take_rate, minimum_price
FROM pricing_rules WHERE is_active
UNION ALL BY NAME
SELECT 'discount' AS rule_kind, id AS rule_id, code, discount_type, discount_value, current_uses,
       max_uses, valid_until
FROM discount_rules WHERE is_active
"""

RECORDS_BY_ID_PATTERN = """
FROM (SELECT 'stored_transactions' AS table_name, id AS record_id, id AS transaction_id,
             leakage_amount, category, gross_amount, commission_amount, has_leakage
      FROM stored_transactions
      UNION ALL BY NAME
      SELECT 'leakage_findings' AS table_name, id::VARCHAR AS record_id, transaction_id,
             leakage_amount, leakage_type, severity, status
      FROM leakage_findings)
WHERE regexp_matches(transaction_id, '^sample.', 's')
"""

DATASET_OVERVIEW = f"""
SELECT count(*) FILTER (kind = 'pricing') AS active_pricing_rules,
       count(*) FILTER (kind = 'discount') AS active_discounts,
       count(*) FILTER (kind = 'stored_transactions') AS sample_transactions,
       count(*) FILTER (kind = 'leakage_findings') AS sample_findings
FROM (SELECT rule_kind AS kind FROM ({ACTIVE_RULES})
      UNION ALL
      SELECT table_name FROM ({RECORDS_BY_ID_PATTERN}))
"""

LATEST_RECORDS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name,
       (row_number() OVER (ORDER BY {time_col} DESC NULLS LAST, id))::INTEGER AS recency_rank,
       id::VARCHAR AS record_id, {time_col}::TIMESTAMP AS record_time, {amount_col}::DECIMAL(18,2) AS amount
FROM {table} QUALIFY recency_rank <= {limit}"""
    for table, time_col, amount_col, limit in [
        ("leakage_findings", "created_at", "leakage_amount", 20),
        ("stored_transactions", "created_at", "leakage_amount", 10),
        ("daily_leakage_summary", "report_date", "total_leakage_amount", 7),
    ]
)
