"""DuckDB SQL equivalents of the queries in ``recovery``."""

from tillwatch.plans.shared_sql import (
    DEDUPLICATED_FINDINGS,
    RUN_AT,
    TEAM_SIZE,
    ROUND_ROBIN_ASSIGNEES,
    divide_half_up,
)

_UNASSIGNED_FINDINGS = """(
    SELECT id AS finding_id, transaction_id, leakage_type, severity, leakage_amount, created_at,
           (leakage_amount * CASE severity WHEN 'critical' THEN 10 WHEN 'high' THEN 5
                                           WHEN 'medium' THEN 2 ELSE 1 END)::DECIMAL(18,2)
               AS priority_score,
           row_number() OVER (ORDER BY leakage_amount DESC, created_at NULLS LAST, id) AS place
    FROM leakage_findings WHERE status = 'detected')"""

# Number the changes per finding, then find the row number of each of the three transitions:
# 0 if the stored status is already that transition's target, null if it does not occur.
_EVALUATED_STATUS_CHANGES = """(
    WITH placed AS (
        SELECT c.*, f.id IS NOT NULL AS is_known, f.status,
               row_number() OVER (PARTITION BY finding_id ORDER BY changed_at, change_id) AS place
        FROM (SELECT DISTINCT * FROM status_changes) c
        LEFT JOIN leakage_findings f ON f.id = finding_id),
    opened AS (
        SELECT *, min(CASE WHEN status = 'investigating' THEN 0
                           WHEN status = 'detected' AND new_status = 'investigating' THEN place END)
                  OVER (PARTITION BY finding_id) AS opened
        FROM placed),
    pursued AS (
        SELECT *, min(CASE WHEN status = 'recovering' THEN 0
                           WHEN place > opened AND new_status = 'recovering' THEN place END)
                  OVER (PARTITION BY finding_id) AS pursued
        FROM opened),
    closed AS (
        SELECT *, min(place) FILTER (place > pursued AND new_status IN ('recovered', 'written_off'))
                  OVER (PARTITION BY finding_id) AS closed
        FROM pursued)
    SELECT *, coalesce(place IN (opened, pursued, c.closed), false) AS is_accepted FROM closed c)"""

RECOVERY_ASSIGNMENT_JOB = f"""
SELECT finding_id, place AS queue_position, transaction_id, leakage_type, severity, leakage_amount,
       priority_score, email AS assigned_to, member_name AS assigned_to_name,
       'investigating' AS status, {RUN_AT} AS assigned_at
FROM {_UNASSIGNED_FINDINGS} JOIN {ROUND_ROBIN_ASSIGNEES} ON turn = (place - 1) % {TEAM_SIZE} WHERE place <= 20
"""

PRIORITY_QUEUE = f"""
SELECT row_number() OVER (ORDER BY priority_score DESC, created_at NULLS LAST, finding_id)
           AS queue_position,
       finding_id, transaction_id, leakage_type, severity, leakage_amount, priority_score
FROM {_UNASSIGNED_FINDINGS} QUALIFY queue_position <= 20
"""

RECOVERY_BACKLOG_SCHEDULE = f"""
SELECT finding_id, place AS queue_position, (place + 19) // 20 AS round_number,
       {RUN_AT} + to_hours(4 * (round_number - 1)) AS round_at, email AS assigned_to, leakage_amount
FROM {_UNASSIGNED_FINDINGS} JOIN {ROUND_ROBIN_ASSIGNEES} ON turn = (place - 1) % 20 % {TEAM_SIZE}
"""

ADVANCE_FINDING_STATUS = f"""
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY finding_id) AS accepted
    FROM {_EVALUATED_STATUS_CHANGES} WHERE is_accepted
    QUALIFY place = max(place) OVER (PARTITION BY finding_id))
SELECT id AS finding_id, f.status AS previous_status, coalesce(new_status, f.status) AS status,
       CASE WHEN place = closed THEN changed_at ELSE resolved_at END AS resolved_at,
       CASE WHEN place = closed THEN notes ELSE resolution_notes END AS resolution_notes,
       coalesce(accepted, 0) AS accepted_changes
FROM leakage_findings f LEFT JOIN latest ON id = latest.finding_id
"""

REJECTED_STATUS_CHANGES = f"""
SELECT change_id, finding_id, new_status,
       coalesce(last_value(CASE WHEN is_accepted THEN new_status END IGNORE NULLS)
                OVER (PARTITION BY finding_id ORDER BY place), status) AS status_before,
       CASE WHEN NOT is_known THEN 'unknown_finding'
            WHEN new_status IN ('detected', 'investigating', 'recovering', 'recovered',
                                'written_off') THEN 'illegal_move'
            ELSE 'unknown_status' END AS reason
FROM {_EVALUATED_STATUS_CHANGES} QUALIFY NOT is_accepted
"""

RESET_ASSIGNMENTS = """
SELECT id AS finding_id, if(is_test, 'detected', status) AS status,
       if(is_test, NULL, assigned_to) AS assigned_to, assigned_at, is_test AS was_reset
FROM (SELECT *, regexp_matches(transaction_id, '^test.', 's') AS is_test FROM leakage_findings)
"""

FINDINGS_BY_STATUS = f"""
SELECT status, count(*) AS finding_count, count(*) - count(assigned_to) AS unassigned_count,
       sum(leakage_amount)::DECIMAL(18,2) AS total_amount,
       {divide_half_up("sum(age)", "count(age) * 3600000000", 1, "DECIMAL(18,1)")} AS avg_age_hours
FROM (SELECT *, epoch_us({RUN_AT}) - epoch_us(created_at) AS age FROM leakage_findings)
GROUP BY status
ORDER BY list_position(['detected', 'investigating', 'recovering', 'recovered', 'written_off'],
                       status) NULLS LAST
"""

ASSIGNEE_WORKLOAD = f"""
SELECT assigned_to, count(*) AS assigned_findings,
       sum(leakage_amount)::DECIMAL(18,2) AS total_leakage_value,
       avg(epoch_us({RUN_AT}) - epoch_us(assigned_at)) / 3.6e9 AS avg_assignment_age_hours
FROM leakage_findings WHERE assigned_to IS NOT NULL GROUP BY 1 ORDER BY 3 DESC, 1
"""

UNASSIGNED_URGENT_FINDINGS = f"""
SELECT id AS finding_id, transaction_id, leakage_type, severity, leakage_amount, description,
       created_at, (epoch_us({RUN_AT}) - epoch_us(created_at)) / 3.6e9 AS hours_unassigned
FROM leakage_findings WHERE status = 'detected' AND severity IN ('critical', 'high')
ORDER BY leakage_amount DESC, id
"""

ACTIVE_HIGH_VALUE_FINDINGS = """
SELECT id AS finding_id, transaction_id, seller_id, category, leakage_type, severity,
       leakage_amount, status, assigned_to, created_at
FROM leakage_findings
JOIN (SELECT id AS transaction_id, seller_id, category FROM stored_transactions)
     USING (transaction_id)
WHERE status IN ('detected', 'investigating') AND severity IN ('critical', 'high')
ORDER BY leakage_amount DESC, id
"""

SELLER_OPEN_BALANCES = f"""
SELECT seller_id, count(*) FILTER (is_open) AS open_findings,
       sum(if(is_open, leakage_amount, 0))::DECIMAL(18,2) AS open_amount,
       sum(if(status = 'recovered', leakage_amount, 0))::DECIMAL(18,2) AS recovered_amount,
       sum(if(status = 'written_off', leakage_amount, 0))::DECIMAL(18,2) AS written_off_amount,
       min(created_at) FILTER (is_open) AS oldest_open_at
FROM (SELECT *, status IS NULL OR status NOT IN ('recovered', 'written_off') AS is_open
      FROM {DEDUPLICATED_FINDINGS})
JOIN (SELECT id AS transaction_id, seller_id FROM stored_transactions) USING (transaction_id)
GROUP BY 1
"""

RECOVERY_OUTCOMES_BY_MONTH = f"""
SELECT date_trunc('month', created_at)::DATE AS detected_month, leakage_type,
       count(*) AS finding_count, sum(leakage_amount)::DECIMAL(18,2) AS found_amount,
       sum(if(status = 'recovered', leakage_amount, 0))::DECIMAL(18,2) AS recovered_amount,
       sum(if(status = 'written_off', leakage_amount, 0))::DECIMAL(18,2) AS written_off_amount,
       CASE WHEN found_amount > 0
            THEN {divide_half_up("100 * recovered_amount", "found_amount", 1, "DECIMAL(18,1)")}
       END AS recovery_percentage,
       median(epoch_us(resolved_at) - epoch_us(created_at))
           FILTER (status IN ('recovered', 'written_off')) / 3.6e9 AS median_hours_to_close
FROM leakage_findings WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
