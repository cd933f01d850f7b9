"""Registry of predefined queries by name, built from the public functions of the listed modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    analytics,
    audits,
    capture,
    commission,
    daily,
    discounts,
    outboxes,
    predictions,
    recovery,
    streams,
    upkeep,
)

_MODULES = (
    capture,
    commission,
    discounts,
    audits,
    daily,
    outboxes,
    recovery,
    analytics,
    upkeep,
    streams,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
