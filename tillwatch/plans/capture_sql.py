"""DuckDB SQL equivalents of the queries in ``capture``."""

from tillwatch.plans.shared_sql import (
    DEDUPLICATED_PAYLOADS,
    NEW_SALES,
    PAYLOADS,
    POSTS_WITH_ITEMS,
    SALE_COLUMNS,
)

PARSE_TRANSACTION_POSTS = f"SELECT * EXCLUDE (violations) FROM {PAYLOADS}"

REJECTED_PAYLOADS = f"""
SELECT post_id, item_index, id, violations FROM {PAYLOADS} WHERE violations != ''
UNION ALL
SELECT post_id, 0, NULL, 'unreadable' FROM {POSTS_WITH_ITEMS} WHERE items IS NULL
"""

DROPPED_REPEAT_PAYLOADS = f"""
WITH kept AS (
    SELECT id, 'already_stored' AS reason, NULL AS post_id, NULL AS item_index,
           struct_pack({SALE_COLUMNS}) AS facts
    FROM (SELECT * REPLACE (coalesce(is_free_trial, false) AS is_free_trial)
          FROM stored_transactions)
    UNION ALL
    SELECT id, 'repeated', post_id, item_index, struct_pack({SALE_COLUMNS})
    FROM {DEDUPLICATED_PAYLOADS} ANTI JOIN stored_transactions USING (id))
SELECT p.post_id, p.item_index, id, reason,
       struct_pack({SALE_COLUMNS}) IS DISTINCT FROM kept.facts AS conflicting
FROM {PAYLOADS} p JOIN kept USING (id)
WHERE violations = ''
  AND (reason = 'already_stored' OR p.post_id != kept.post_id OR p.item_index != kept.item_index)
"""

TRANSACTION_CAPTURE_JOB = f"""
SELECT id, {SALE_COLUMNS}, false AS has_leakage, 0::DECIMAL(10,2) AS leakage_amount, created_at
FROM {NEW_SALES}
"""

EXTERNAL_ORDERS_AUDIT = """
WITH lines AS (
    SELECT l_orderkey, l_suppkey, TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(10,2)) AS price,
           TRY_CAST(l_tax::VARCHAR AS DECIMAL(10,2)) AS tax
    FROM lineitem),
parts AS (
    SELECT l_orderkey, l_suppkey, sum(price)::DECIMAL(18,2) AS gross,
           round(sum(price::DECIMAL(20,2) * tax), 2)::DECIMAL(18,2) AS fee
    FROM lines WHERE l_suppkey IS NOT NULL AND price IS NOT NULL AND tax IS NOT NULL
    GROUP BY ALL)
SELECT 'ext_' || l_orderkey || '_' || l_suppkey AS id, l_suppkey::VARCHAR AS seller_id,
       o_custkey::VARCHAR AS buyer_id, c_mktsegment AS category, gross AS gross_amount,
       fee AS commission_amount, (gross - fee)::DECIMAL(18,2) AS net_to_seller,
       coalesce(length(c_mktsegment) <= 100 AND least(gross, fee, gross - fee) >= 0
                AND greatest(gross, fee, gross - fee) <= 99999999.99, false) AS is_valid,
       CASE WHEN is_valid AND gross::DECIMAL(20,2) * 0.04 - fee > 0.01
            THEN CASE WHEN fee = 0 THEN 'missing_commission' ELSE 'wrong_rate' END
       END AS leakage_type
FROM parts LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
"""
