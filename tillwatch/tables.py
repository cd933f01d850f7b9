"""The platform's table definitions for the audit store and its inputs."""

from tillwatch.functions.expressions import is_in
from tillwatch.functions.money import MONEY_TYPE, RATE_TYPE, TOTAL_TYPE
from tillwatch.schema import RUN_TIME, Field, Table, unconstrained_fields
from tillwatch.vocabulary import DISCOUNT_KINDS, SEVERITIES, STATUSES

TIME = "timestamp_ntz"

# The five core tables of an audit store.

PRICING_RULES = Table(
    "pricing_rules",
    key=("category", "product_type"),
    fields=(
        Field("id", "bigint", required=True),
        Field("category", "string", required=True, max_length=100),
        Field("product_type", "string", required=True, max_length=50),
        Field("base_take_rate", RATE_TYPE, required=True),
        Field("minimum_price", MONEY_TYPE, default="0"),
        Field("maximum_price", MONEY_TYPE),
        Field("is_active", "boolean", default="true"),
        Field("created_at", TIME, default=RUN_TIME),
        Field("updated_at", TIME, default=RUN_TIME),
        Field("last_update_id", "bigint", derived=True),
    ),
    faults={"rate_out_of_range": "base_take_rate < 0 OR base_take_rate > 100"},
)

DISCOUNT_RULES = Table(
    "discount_rules",
    key=("code",),
    fields=(
        Field("id", "bigint", required=True),
        Field("code", "string", required=True, max_length=50),
        Field("discount_type", "string", required=True),
        Field("discount_value", MONEY_TYPE, required=True),
        Field("minimum_purchase", MONEY_TYPE, default="0"),
        Field("max_uses", "int"),
        Field("current_uses", "int", default="0"),
        Field("valid_from", TIME, default=RUN_TIME),
        Field("valid_until", TIME),
        Field("is_active", "boolean", default="true"),
        Field("created_at", TIME, default=RUN_TIME),
        Field("last_update_id", "bigint", derived=True),
    ),
    faults={
        "unknown_discount_type": f"NOT {is_in('discount_type', DISCOUNT_KINDS)}",
        "value_out_of_range": (
            "discount_value < 0 OR (discount_type = 'percentage' AND discount_value > 100)"
        ),
    },
)

SALES = Table(
    "stored_transactions",
    key=("id",),
    fields=(
        Field("id", "string", required=True, max_length=100),
        Field("seller_id", "string", required=True, max_length=100),
        Field("buyer_id", "string", required=True, max_length=100),
        Field("category", "string", required=True, max_length=100),
        Field("product_type", "string", required=True, max_length=50),
        Field("gross_amount", MONEY_TYPE, required=True),
        Field("commission_amount", MONEY_TYPE, required=True),
        Field("commission_rate", RATE_TYPE),
        Field("net_to_seller", MONEY_TYPE, required=True),
        Field("discount_code", "string", max_length=50),
        Field("is_free_trial", "boolean", default="false"),
        Field("has_leakage", "boolean", default="false"),
        Field("leakage_amount", MONEY_TYPE, default="0", stored_as=TOTAL_TYPE),
        Field("created_at", TIME, default=RUN_TIME),
        Field("processed_at", TIME),
        Field("expected_commission", MONEY_TYPE, derived=True),
        Field("expected_rate", RATE_TYPE, derived=True),
    ),
    faults={
        "negative_amount": "gross_amount < 0 OR commission_amount < 0 OR net_to_seller < 0",
        "rate_out_of_range": "commission_rate < 0 OR commission_rate > 100",
        "amounts_inconsistent": "gross_amount < commission_amount + net_to_seller - 1",
    },
    dated_by="created_at",
)

FINDINGS = Table(
    "leakage_findings",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        Field("transaction_id", "string", required=True, max_length=100),
        Field("leakage_type", "string", required=True, max_length=50),
        Field("severity", "string", required=True),
        Field("leakage_amount", MONEY_TYPE, required=True, stored_as=TOTAL_TYPE),
        Field("expected_amount", MONEY_TYPE),
        Field("actual_amount", MONEY_TYPE),
        Field("description", "string"),
        Field("evidence", "string"),
        Field("status", "string", default="'detected'"),
        Field("assigned_to", "string", max_length=100),
        Field("assigned_at", TIME),
        Field("resolved_at", TIME),
        Field("resolution_notes", "string"),
        Field("created_at", TIME, default=RUN_TIME),
        Field("request_id", "bigint", derived=True),
    ),
    faults={
        "unknown_severity": f"NOT {is_in('severity', SEVERITIES)}",
        "unknown_status": f"NOT {is_in('status', STATUSES)}",
    },
    dated_by="created_at",
)

# Historical reports read this table so that archiving does not change their results.
ALL_FINDINGS = FINDINGS.with_archive

LEAKAGE_BY_TYPE_DTYPE = f"map<string, struct<count: bigint, amount: {TOTAL_TYPE}>>"
TOP_SELLERS_DTYPE = (
    f"array<struct<seller_id: string, count: bigint, amount: {TOTAL_TYPE}>>"
)

SUMMARIES = Table(
    "daily_leakage_summary",
    key=("report_date",),
    fields=(
        Field("id", "bigint", required=True),
        Field("report_date", "date", required=True),
        Field("total_transactions", "bigint", required=True, default="0"),
        Field("transactions_with_leakage", "bigint", required=True, default="0"),
        Field("leakage_percentage", RATE_TYPE, default="0"),
        Field("total_leakage_amount", TOTAL_TYPE, default="0"),
        Field("total_findings", "bigint", required=True, default="0"),
        *(
            Field(f"{severity}_findings", "bigint", default="0")
            for severity in SEVERITIES
        ),
        Field("top_leakage_category", "string"),
        Field("top_leakage_seller", "string"),
        Field("created_at", TIME, default=RUN_TIME),
        Field("leakage_by_type", LEAKAGE_BY_TYPE_DTYPE, derived=True),
        Field("top_sellers", TOP_SELLERS_DTYPE, derived=True),
    ),
)

CORE_TABLES = (PRICING_RULES, DISCOUNT_RULES, SALES, FINDINGS, SUMMARIES)

# Input tables awaiting processing. The logs among them have at-least-once delivery, so they may
# contain exact duplicates.

POSTS = Table(
    "transaction_posts",
    key=("post_id",),
    fields=unconstrained_fields(post_id="bigint", received_at=TIME, body="string"),
)

VALIDATION_REQUESTS = Table(
    "validation_requests",
    key=("request_id",),
    fields=unconstrained_fields(
        request_id="bigint",
        received_at=TIME,
        transaction_id="string",
        transaction_data="string",
    ),
    starts_empty=True,
)

DISCOUNT_REQUESTS = Table(
    "discount_requests",
    key=("request_id",),
    fields=unconstrained_fields(request_id="bigint", received_at=TIME, body="string"),
)

PRICING_RULE_UPDATES = Table(
    "pricing_rule_updates",
    key=("update_id",),
    fields=unconstrained_fields(
        update_id="bigint",
        category="string",
        product_type="string",
        base_take_rate=RATE_TYPE,
        minimum_price=MONEY_TYPE,
        is_active="boolean",
    ),
)

DISCOUNT_RULE_UPDATES = Table(
    "discount_rule_updates",
    key=("update_id",),
    fields=unconstrained_fields(
        update_id="bigint",
        code="string",
        discount_type="string",
        discount_value=MONEY_TYPE,
        minimum_purchase=MONEY_TYPE,
        max_uses="int",
        current_uses="int",
        valid_from=TIME,
        valid_until=TIME,
        is_active="boolean",
    ),
)

STATUS_CHANGES = Table(
    "status_changes",
    key=("change_id",),
    fields=unconstrained_fields(
        change_id="bigint",
        changed_at=TIME,
        finding_id="bigint",
        new_status="string",
        changed_by="string",
        notes="string",
    ),
)

RECOVERY_TEAM = Table(
    "recovery_team",
    key=("slot",),
    fields=unconstrained_fields(slot="bigint", email="string", member_name="string"),
)

# Tables read only by queries.

RATE_HISTORY = Table(
    "pricing_rate_history",
    key=("history_id",),
    fields=unconstrained_fields(
        history_id="bigint",
        category="string",
        product_type="string",
        base_take_rate=RATE_TYPE,
        valid_from=TIME,
    ),
)

PARTNER_SALES = Table(
    "partner_sales",
    key=("sale_id",),
    fields=unconstrained_fields(
        sale_id="bigint",
        seller_id="string",
        category="string",
        product_type="string",
        gross_amount=MONEY_TYPE,
        commission_amount=MONEY_TYPE,
        net_to_seller=MONEY_TYPE,
        discount_code="string",
        created_at=TIME,
    ),
)

# Quarantine tables that need more than the rejected row and its violations.

REJECTIONS_DTYPE = "array<struct<item_index: int, id: string, violations: string>>"

REJECTED_POSTS = Table(
    "rejected_transaction_posts",
    key=("post_id",),
    fields=(*POSTS.fields, Field("rejections", REJECTIONS_DTYPE)),
    starts_empty=True,
)

REJECTED_LINES = Table(
    "rejected_export_lines",
    key=("file", "line"),
    fields=unconstrained_fields(file="string", line="string", violations="string"),
    starts_empty=True,
)

REJECTED_CHANGES = Table(
    "rejected_status_changes",
    key=("change_id",),
    fields=STATUS_CHANGES.fields
    + unconstrained_fields(status_before="string", reason="string"),
    starts_empty=True,
)

_ISSUE_FIELDS = unconstrained_fields(
    request_id="bigint",
    leakage_type="string",
    transaction_id="string",
    discount_code="string",
    severity="string",
    leakage_amount=TOTAL_TYPE,
    received_at=TIME,
    description="string",
    evidence="string",
)

REJECTED_DISCOUNT_ISSUES = Table(
    "rejected_discount_issues",
    key=("transaction_id", "leakage_type"),
    fields=(*_ISSUE_FIELDS, Field("violations", "string")),
    starts_empty=True,
)

# Tables that track completed work so that a restarted job can skip it.

ACCEPTED_CHANGES = Table(
    "accepted_status_changes",
    key=("change_id",),
    fields=(*STATUS_CHANGES.fields, Field("status_before", "string")),
    starts_empty=True,
)

# Days that have received new sales since their summaries were computed.
STALE_DAYS = Table(
    "stale_days",
    key=("day",),
    fields=unconstrained_fields(day="date"),
    starts_empty=True,
)

ASSIGNMENTS = Table(
    "assignments",
    key=("assigned_at", "finding_id"),
    fields=unconstrained_fields(
        finding_id="bigint",
        queue_position="bigint",
        transaction_id="string",
        leakage_type="string",
        severity="string",
        leakage_amount=TOTAL_TYPE,
        priority_score=TOTAL_TYPE,
        assigned_to="string",
        assigned_to_name="string",
        status="string",
        assigned_at=TIME,
    ),
    starts_empty=True,
)

# Outbox tables: messages awaiting delivery by a sender outside Spark.

ALERT_OUTBOX = Table(
    "alert_outbox",
    key=("transaction_id", "leakage_type"),
    fields=unconstrained_fields(
        transaction_id="string",
        leakage_type="string",
        subject="string",
        amount_text="string",
        link="string",
        body="string",
    ),
    starts_empty=True,
)

REPORT_OUTBOX = Table(
    "report_outbox",
    key=("report_date",),
    fields=unconstrained_fields(
        report_date="date",
        subject="string",
        total_text="string",
        share_text="string",
        type_lines="string",
        body="string",
    ),
    starts_empty=True,
)

TASK_OUTBOX = Table(
    "task_outbox",
    key=("task_key",),
    fields=unconstrained_fields(
        task_key="string",
        finding_id="bigint",
        recipient="string",
        subject="string",
        severity_label="string",
        severity_color="string",
        description_html="string",
        link="string",
        body="string",
    ),
    starts_empty=True,
)

# Tables maintained by the streaming queries.

DISCOUNT_ISSUES = Table(
    "discount_issues",
    key=("request_id", "leakage_type"),
    fields=_ISSUE_FIELDS,
    starts_empty=True,
)

DAILY_TOTALS = Table(
    "daily_totals",
    key=("report_date",),
    fields=unconstrained_fields(
        report_date="date",
        total_transactions="bigint",
        transactions_with_leakage="bigint",
        leakage_percentage=RATE_TYPE,
        total_leakage_amount=TOTAL_TYPE,
    ),
    starts_empty=True,
)

DISCOUNT_COUNTERS = Table(
    "discount_counters",
    key=("code",),
    fields=unconstrained_fields(
        code="string",
        new_uses="bigint",
        total_uses="bigint",
        max_uses="int",
        uses_over_cap="bigint",
        last_used_at=TIME,
    ),
    starts_empty=True,
)

# All tables that a store can contain.
STORE_TABLES = (
    *CORE_TABLES,
    *(table.quarantine for table in CORE_TABLES),
    FINDINGS.archive,
    SUMMARIES.archive,
    RECOVERY_TEAM,
    VALIDATION_REQUESTS,
    VALIDATION_REQUESTS.quarantine,
    DISCOUNT_REQUESTS.quarantine,
    PRICING_RULE_UPDATES.quarantine,
    DISCOUNT_RULE_UPDATES.quarantine,
    REJECTED_POSTS,
    REJECTED_LINES,
    REJECTED_CHANGES,
    REJECTED_DISCOUNT_ISSUES,
    *(table.load_record for table in CORE_TABLES),
    ACCEPTED_CHANGES,
    STALE_DAYS,
    ASSIGNMENTS,
    ALERT_OUTBOX,
    REPORT_OUTBOX,
    TASK_OUTBOX,
    DISCOUNT_ISSUES,
    DAILY_TOTALS,
    DISCOUNT_COUNTERS,
)
