"""Exact decimal arithmetic. Amounts are compared unrounded and rounded half-up on output."""

from __future__ import annotations

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(5,2)"
UNROUNDED_TYPE = "decimal(18,6)"


def as_money(amount: str) -> str:
    """Cast a per-sale amount to ``MONEY_TYPE``, rounding to cents."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def as_total(amount: str) -> str:
    """Cast an amount that may exceed the per-sale range to ``TOTAL_TYPE``, rounding to cents."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def sum_amounts(amount: str, where: str | None = None) -> str:
    """Build an aggregate that sums the amounts, rounded to cents; 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return as_total(f"coalesce(sum({amount}){filter_clause}, 0)")


def percent_of(rate: str, amount: str) -> str:
    """Compute ``rate`` percent of the amount without loss of precision."""
    return f"CAST(({amount}) * ({rate}) * 0.01 AS {UNROUNDED_TYPE})"


def ratio(dividend: str, divisor: str, places: int, dtype: str) -> str:
    """Divide and round half-up to ``places`` decimals; null if the divisor is 0.

    Decimal division already rounds, and double rounding can give the wrong result near a tie.
    Truncating the quotient to one extra decimal place before rounding avoids this.
    """
    scale_factor = 10 ** (places + 1)
    truncated = f"(CAST({dividend} AS decimal(30,2)) * {scale_factor}) div ({divisor})"
    rounded = f"round(({truncated}) * {1 / scale_factor:.{places + 1}f}, {places})"
    return f"CAST(IF(({divisor}) = 0, NULL, {rounded}) AS {dtype})"


def percentage(part: str, total: str, places: int, dtype: str = RATE_TYPE) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded half-up; null if ``total`` is 0."""
    return ratio(f"CAST({part} AS decimal(26,2)) * 100", total, places, dtype)


def format_dollars(amount: str) -> str:
    """Format an amount with two decimals and no thousands separators, e.g. ``$1234.50``."""
    return f"concat('$', CAST({as_total(amount)} AS string))"


def short_number(number: str) -> str:
    """Format a number with up to two decimals and no trailing zeros: ``100``, ``12.5``, ``0``."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST({as_total(number)} AS string)))"
