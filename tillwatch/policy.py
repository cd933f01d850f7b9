"""Configuration for audit thresholds and custom checks."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

from tillwatch.vocabulary import SEVERITIES

DASHBOARD_URL = "https://dashboard.example"


@dataclass(frozen=True)
class LeakageCheck:
    """A rule that detects one type of revenue leakage and defines the resulting finding.

    ``condition``, ``amount``, ``expected`` and ``actual`` are Spark SQL expressions over the
    audited row. ``description`` is a template with ``{expression}`` placeholders.
    If the unrounded amount exceeds ``high_above``, ``severity`` is overridden with ``high``.
    """

    leakage_type: str | None
    condition: str
    severity: str
    description: str
    amount: str = "0"
    expected: str = "NULL"
    actual: str = "NULL"
    high_above: Decimal | None = None

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )


@dataclass(frozen=True)
class AuditPolicy:
    """Thresholds and custom checks for the commission and discount audits.

    Attributes:
        tolerance: maximum difference treated as a rounding error.
        high_commission_loss: loss above which a wrong rate is high severity.
        high_discount_loss: amount above which an excess discount is high severity.
        trial_grace_days: number of calendar days an unpaid free trial stays pending.
        exempt_sellers: sellers excluded from commission findings, such as in-house accounts.
        custom_checks: additional commission checks, evaluated in order after the built-in ones.
        dashboard_url: base URL for links in alerts, reports and tasks.
    """

    tolerance: Decimal = Decimal("0.01")
    high_commission_loss: Decimal = Decimal("50")
    high_discount_loss: Decimal = Decimal("10")
    trial_grace_days: int = 0
    exempt_sellers: tuple[str, ...] = ()
    custom_checks: tuple[LeakageCheck, ...] = ()
    dashboard_url: str = DASHBOARD_URL

    def __post_init__(self) -> None:
        if self.tolerance < 0 or self.trial_grace_days < 0:
            raise ValueError("tolerance and trial_grace_days must not be negative")

    @classmethod
    def from_json(cls, text: str) -> AuditPolicy:
        """Parse a policy from a JSON object with the attribute names as keys."""
        settings = json.loads(text, parse_float=Decimal)
        sellers = tuple(settings.pop("exempt_sellers", ()))
        checks = tuple(
            LeakageCheck(**check) for check in settings.pop("custom_checks", ())
        )
        return cls(exempt_sellers=sellers, custom_checks=checks, **settings)


@dataclass(frozen=True)
class SeverityThresholds:
    """Amounts a loss must exceed to be classified as high or medium severity."""

    high_above: Decimal
    medium_above: Decimal

    def __post_init__(self) -> None:
        if self.medium_above > self.high_above:
            raise ValueError("the medium band must not start above the high band")


DEFAULT_POLICY = AuditPolicy()
STANDARD_THRESHOLDS = SeverityThresholds(
    high_above=Decimal("50"), medium_above=Decimal("10")
)
RELAXED_THRESHOLDS = SeverityThresholds(
    high_above=Decimal("100"), medium_above=Decimal("25")
)
