"""Enumerated column values for severities, statuses, leakage types and discount types."""

# From most to least severe.
SEVERITIES = ("critical", "high", "medium", "low")
URGENT_SEVERITIES = ("critical", "high")

# Finding statuses, in lifecycle order.
STATUSES = ("detected", "investigating", "recovering", "recovered", "written_off")
CLOSED_STATUSES = ("recovered", "written_off")

# Leakage types reported by the commission and discount audits.
COMMISSION_TYPES = (
    "missing_commission",
    "wrong_rate",
    "free_trial_unpaid",
    "underpriced",
)
DISCOUNT_TYPES = (
    "invalid_code",
    "expired_code",
    "exceeded_uses",
    "below_minimum",
    "incorrect_discount_amount",
)

# Leakage types that violate a rule without a measurable loss.
POLICY_VIOLATIONS = (
    "underpriced",
    "free_trial_unpaid",
    "invalid_code",
    "expired_code",
    "exceeded_uses",
    "below_minimum",
)

# Allowed values of ``discount_type``.
DISCOUNT_KINDS = ("percentage", "fixed_amount")
