"""Shared DuckDB SQL fragments. Each constant is a subquery or a literal."""

RUN_AT = "TIMESTAMP '2025-06-30 20:00:00'"

COMMISSION_TYPES = (
    "'missing_commission', 'wrong_rate', 'free_trial_unpaid', 'underpriced'"
)
MISUSE_TYPES = (
    "'expired_code', 'exceeded_uses', 'below_minimum', 'incorrect_discount_amount'"
)
DISCOUNT_TYPES = f"'invalid_code', {MISUSE_TYPES}"

SALE_COLUMNS = """seller_id, buyer_id, category, product_type, gross_amount, commission_amount,
    commission_rate, net_to_seller, discount_code, is_free_trial"""


def divide_half_up(dividend: str, divisor: str, places: int, dtype: str) -> str:
    """Build a division rounded half-up, using integers since DuckDB divides decimals as doubles."""
    a, b = (
        f"(({value})::DECIMAL(32,2) * 100)::HUGEINT" for value in (dividend, divisor)
    )
    units = f"sign({a}) * sign({b}) * ((2 * abs({a}) * {10**places} + abs({b})) // abs(2 * {b}))"
    return f"CASE WHEN {b} != 0 THEN (({units})::BIGINT * {10**-places})::{dtype} END"


def _quote_json_numbers(body: str) -> str:
    """Build SQL that quotes numeric JSON fields with a ``#`` prefix to preserve precision."""
    return rf"""regexp_replace({body}, '([^\\]"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"#\2"', 'g')"""


def _extract_number(field: str, dtype: str = "DECIMAL(10,2)") -> str:
    text = f"(item ->> '{field}')"
    is_numeric = rf"regexp_full_match({text}, '#.*|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST(ltrim({text}, '#') AS {dtype}) END"


POSTS_WITH_ITEMS = f"""(
    SELECT post_id, received_at,
           CASE WHEN len(list_filter(items, lambda i: json_type(i) IS DISTINCT FROM 'OBJECT')) = 0
                THEN items END AS items
    FROM (SELECT post_id, received_at,
                 CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN doc -> '$[*]' END
                     AS items
          FROM (SELECT DISTINCT post_id, received_at,
                       CASE WHEN json_valid(body) THEN {_quote_json_numbers("body")}::JSON END AS doc
                FROM transaction_posts)))"""

PAYLOADS = f"""(
    SELECT *, concat_ws(',',
        CASE WHEN id IS NULL OR seller_id IS NULL OR buyer_id IS NULL OR category IS NULL
               OR product_type IS NULL OR gross_amount IS NULL OR commission_amount IS NULL
               OR net_to_seller IS NULL THEN 'missing_field' END,
        CASE WHEN greatest(length(id), length(seller_id), length(buyer_id), length(category)) > 100
               OR greatest(length(product_type), length(discount_code)) > 50 THEN 'too_long' END,
        CASE WHEN least(gross_amount, commission_amount, net_to_seller) < 0
             THEN 'negative_amount' END,
        CASE WHEN commission_rate NOT BETWEEN 0 AND 100 THEN 'rate_out_of_range' END,
        CASE WHEN commission_amount + net_to_seller - gross_amount > 1
             THEN 'amounts_inconsistent' END) AS violations
    FROM (SELECT post_id, item_index::INTEGER AS item_index, received_at,
                 item ->> 'id' AS id, item ->> 'seller_id' AS seller_id,
                 item ->> 'buyer_id' AS buyer_id, item ->> 'category' AS category,
                 item ->> 'product_type' AS product_type,
                 {_extract_number("amount")} AS gross_amount,
                 {_extract_number("commission")} AS commission_amount,
                 {_extract_number("commission_rate", "DECIMAL(5,2)")} AS commission_rate,
                 {_extract_number("net_to_seller")} AS net_to_seller,
                 nullif(item ->> 'discount_code', '') AS discount_code,
                 coalesce((item -> 'is_free_trial')::VARCHAR = 'true', false) AS is_free_trial
          FROM (SELECT post_id, received_at, unnest(items) AS item,
                       unnest(range(len(items))) AS item_index
                FROM {POSTS_WITH_ITEMS})))"""

DEDUPLICATED_PAYLOADS = f"""(
    SELECT *, received_at AS created_at FROM {PAYLOADS} WHERE violations = ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, post_id, item_index) = 1)"""

NEW_SALES = f"(SELECT * FROM {DEDUPLICATED_PAYLOADS} WHERE id NOT IN (SELECT id FROM stored_transactions))"

PENDING_SALES = "(SELECT * FROM stored_transactions WHERE processed_at IS NULL)"

REQUESTED_SALES = """(
    SELECT * FROM stored_transactions
    WHERE id IN (SELECT transaction_id FROM validation_requests))"""

DEDUPLICATED_FINDINGS = """(
    SELECT * FROM leakage_findings
    QUALIFY id = min(id) OVER (PARTITION BY transaction_id, leakage_type))"""

REQUESTED_DISCOUNT_USES = f"""(
    SELECT request_id, received_at, received_at AS used_at,
           item ->> 'transaction_id' AS transaction_id, item ->> 'discount_code' AS discount_code,
           {_extract_number("gross_amount")} AS gross_amount,
           {_extract_number("commission_amount")} AS commission_amount,
           {_extract_number("net_to_seller")} AS net_to_seller
    FROM (SELECT DISTINCT request_id, received_at,
                 CASE WHEN json_valid(body) THEN {_quote_json_numbers("body")}::JSON END AS item
          FROM discount_requests)
    WHERE json_type(item) = 'OBJECT'
      AND (item ->> 'transaction_id') != '' AND (item ->> 'discount_code') != '')"""

VALID_PRICING_UPDATES = """(
    SELECT * FROM pricing_rule_updates
    WHERE length(category) <= 100 AND length(product_type) <= 50
      AND base_take_rate BETWEEN 0 AND 100)"""

LATEST_PRICING_UPDATES = f"""(
    SELECT * FROM {VALID_PRICING_UPDATES}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY category, product_type))"""

ROUND_ROBIN_ASSIGNEES = """(
    SELECT email, member_name, row_number() OVER (ORDER BY slot) - 1 AS turn FROM recovery_team)"""

TEAM_SIZE = "(SELECT count(*) FROM recovery_team)"


def with_expected_commission(sales: str, rules: str = "pricing_rules") -> str:
    """Build SQL adding each sale's active rule, commission ``due`` and shortfall (``gap``)."""
    return f"""(
    SELECT s.id AS transaction_id, s.seller_id, s.category, s.product_type, s.gross_amount,
           s.commission_amount, s.commission_rate, s.net_to_seller, s.is_free_trial,
           r.base_take_rate, r.minimum_price, r.maximum_price,
           CASE WHEN s.discount_code IS NULL THEN s.gross_amount
                ELSE least(s.gross_amount, s.net_to_seller + s.commission_amount) END AS base,
           base::DECIMAL(20,2) * r.base_take_rate * 0.01 AS due,
           due - s.commission_amount AS gap
    FROM {sales} s LEFT JOIN (SELECT * FROM {rules} WHERE is_active) r
         ON s.category = r.category AND s.product_type = r.product_type)"""


def build_commission_audit_sql(
    sales: str, rules: str = "pricing_rules", tolerance: str = "0.01"
) -> str:
    """Build SQL that returns every sale with its commission finding, or nulls if it has none."""
    return f"""(
    SELECT *,
           CASE WHEN base_take_rate IS NULL THEN NULL
                WHEN gap > {tolerance} AND commission_amount = 0 THEN 'missing_commission'
                WHEN gap > {tolerance} THEN 'wrong_rate'
                WHEN is_free_trial AND gross_amount = 0 THEN 'free_trial_unpaid'
                WHEN gross_amount < minimum_price THEN 'underpriced' END AS leakage_type,
           CASE WHEN leakage_type = 'missing_commission' THEN 'critical'
                WHEN gap > 50 THEN 'high'
                WHEN leakage_type IS NOT NULL THEN 'medium' END AS severity,
           (CASE WHEN gap > {tolerance} THEN round(gap, 2) ELSE 0 END)::DECIMAL(10,2)
               AS leakage_amount,
           (CASE WHEN gap > {tolerance} THEN round(due, 2)
                 WHEN leakage_type = 'underpriced' THEN minimum_price END)::DECIMAL(10,2)
               AS expected_amount,
           CASE WHEN gap > {tolerance} THEN commission_amount ELSE gross_amount END AS actual_amount
    FROM {with_expected_commission(sales, rules)})"""


def build_discount_uses_sql(sales: str) -> str:
    """Build SQL that selects the sales that used a discount code."""
    return f"""(
    SELECT id AS transaction_id, discount_code, gross_amount, commission_amount, net_to_seller,
           created_at AS sold_at, coalesce(created_at, {RUN_AT}) AS used_at
    FROM {sales} WHERE discount_code IS NOT NULL)"""


def discount_issues(
    uses: str, rules: str = "discount_rules", counter: str = "current_uses"
) -> str:
    """Build SQL that returns one row per issue for each discount use."""
    return f"""(
    SELECT *,
           CASE WHEN leakage_type IN ('invalid_code', 'expired_code')
                  OR leakage_type = 'incorrect_discount_amount' AND excess > 10 THEN 'high'
                ELSE 'medium' END AS severity,
           (CASE WHEN leakage_type = 'incorrect_discount_amount' AND excess > 0
                 THEN round(excess, 2) ELSE 0 END)::DECIMAL(18,2) AS leakage_amount
    FROM (SELECT *, unnest(raised) AS leakage_type
          FROM (SELECT u.*,
                       gross_amount - net_to_seller - commission_amount - CASE discount_type
                           WHEN 'percentage'
                           THEN gross_amount::DECIMAL(20,2) * discount_value * 0.01
                           ELSE discount_value END AS excess,
                       used_at < valid_from OR used_at > valid_until AS lapsed,
                       CASE WHEN is_active THEN [
                                CASE WHEN lapsed THEN 'expired_code' END,
                                CASE WHEN {counter} >= max_uses THEN 'exceeded_uses' END,
                                CASE WHEN gross_amount < minimum_purchase THEN 'below_minimum' END,
                                CASE WHEN abs(excess) > 0.01 THEN 'incorrect_discount_amount' END]
                            WHEN lapsed THEN ['expired_code']
                            ELSE ['invalid_code'] END AS raised
                FROM {uses} u LEFT JOIN {rules} r ON u.discount_code = r.code))
    WHERE leakage_type IS NOT NULL)"""


def build_findings_sql(sales: str) -> str:
    """Build SQL that unions the commission and discount audit findings for the sales."""
    return f"""(
    SELECT transaction_id, leakage_type, severity, leakage_amount::DECIMAL(18,2) AS leakage_amount,
           expected_amount, actual_amount
    FROM {build_commission_audit_sql(sales)} WHERE leakage_type IS NOT NULL
    UNION ALL
    SELECT transaction_id, leakage_type, severity, leakage_amount, 0.00, 0.00
    FROM {discount_issues(build_discount_uses_sql(sales))})"""


def _build_top_leakage_sql(column: str) -> str:
    return f"""(
    SELECT day AS report_date, first({column} ORDER BY loss DESC, {column}) AS {column}
    FROM (SELECT created_at::DATE AS day, {column}, coalesce(sum(leakage_amount), 0) AS loss
          FROM stored_transactions WHERE has_leakage GROUP BY 1, 2)
    GROUP BY day)"""


def build_daily_summaries_sql(report_dates: str) -> str:
    """Build SQL that computes the daily summary for each ``report_date`` in ``report_dates``."""
    return f"""(
    SELECT report_date, coalesce(sales, 0) AS total_transactions,
           coalesce(leaking, 0) AS transactions_with_leakage,
           coalesce({divide_half_up("100 * leaking", "sales", 1, "DECIMAL(5,2)")}, 0.00)
               AS leakage_percentage,
           coalesce(amount, 0)::DECIMAL(18,2) AS total_leakage_amount,
           coalesce(findings, 0) AS total_findings, coalesce(critical, 0) AS critical_findings,
           coalesce(high, 0) AS high_findings, coalesce(medium, 0) AS medium_findings,
           coalesce(low, 0) AS low_findings,
           category AS top_leakage_category, seller_id AS top_leakage_seller
    FROM {report_dates}
    LEFT JOIN (SELECT created_at::DATE AS report_date, count(*) AS sales,
                      count(*) FILTER (has_leakage) AS leaking, sum(leakage_amount) AS amount
               FROM stored_transactions GROUP BY 1) USING (report_date)
    LEFT JOIN (SELECT created_at::DATE AS report_date, count(*) AS findings,
                      count(*) FILTER (severity = 'critical') AS critical,
                      count(*) FILTER (severity = 'high') AS high,
                      count(*) FILTER (severity = 'medium') AS medium,
                      count(*) FILTER (severity = 'low') AS low
               FROM leakage_findings GROUP BY 1) USING (report_date)
    LEFT JOIN {_build_top_leakage_sql("category")} USING (report_date)
    LEFT JOIN {_build_top_leakage_sql("seller_id")} USING (report_date))"""


ACTIVE_DAYS = """(
    SELECT created_at::DATE AS report_date FROM stored_transactions WHERE created_at IS NOT NULL
    UNION
    SELECT created_at::DATE FROM leakage_findings WHERE created_at IS NOT NULL)"""
