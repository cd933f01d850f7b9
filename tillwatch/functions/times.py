"""Date and time helpers. Timestamps are naive UTC and independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_now() -> datetime:
    """Return the current time as naive UTC, matching stored timestamps."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal in UTC."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (
        f"CAST(CAST({end} - {start} AS decimal(20,6)) * {MICROS_PER_SECOND} AS bigint)"
    )


def sum_micros_between(start: str, end: str) -> str:
    """Sum durations in microseconds as a decimal, since a million rows can overflow a bigint."""
    return f"sum(CAST({micros_between(start, end)} AS decimal(18,0)))"


def start_of_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def format_long_date(date_expr: str) -> str:
    """Format a date in long form, e.g. ``Sunday, June 1, 2025``."""
    return f"date_format({date_expr}, 'EEEE, MMMM d, yyyy')"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates, open-ended if ``last`` is ``None``."""

    first: date
    last: date | None

    @classmethod
    def before(cls, run_at: datetime, num_days: int = 1) -> DateRange:
        """Return the range of the last ``num_days`` complete days before ``run_at``."""
        if num_days < 1:
            raise ValueError(f"the number of days must be at least 1, not {num_days}")
        run_date = to_naive_utc(run_at).date()
        return cls(run_date - timedelta(days=num_days), run_date - timedelta(days=1))

    @classmethod
    def since(cls, timestamp: datetime) -> DateRange:
        """Return an open-ended range starting on the timestamp's UTC date."""
        return cls(to_naive_utc(timestamp).date(), None)

    def has(self, date_str: str) -> bool:
        """Check whether a Spark-formatted date is in the range. Years past 9999 start with +."""
        if date_str.startswith("+"):
            return self.last is None
        return str(self.first) <= date_str <= str(self.last or date.max)

    def contain(self, timestamp: str) -> str:
        """Build a SQL predicate that checks whether the timestamp is in the range."""
        start_condition = f"{timestamp} >= {timestamp_literal(datetime.combine(self.first, time.min))}"
        if self.last is None:
            return start_condition
        return f"{start_condition} AND {timestamp} <= {timestamp_literal(datetime.combine(self.last, time.max))}"
