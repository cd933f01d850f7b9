"""Point-in-time lookup of the list rate in effect when a sale was made."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, columns
from tillwatch.operators.commission import RULE_KEY
from tillwatch.runtime.scratch import materialize


def with_effective_rate(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``rate_in_force``, which is null if a sale has no timestamp or predates the first entry.

    An entry applies from its ``valid_from`` until the product's next entry. Ties are broken by the
    highest ``history_id``. The validity periods are materialized first, so Spark can broadcast
    them when small and otherwise split join partitions skewed by a popular product.
    """
    latest_rate = columns(rate_in_force="max_by(base_take_rate, history_id)")
    entries = history.groupBy(*RULE_KEY, "valid_from").agg(*latest_rate)
    valid_until_sql = f"lead(valid_from) OVER (PARTITION BY {', '.join(RULE_KEY)} ORDER BY valid_from)"
    periods = materialize(assign(entries, valid_until=valid_until_sql))
    join_conditions = [
        *(sales[name] == periods[name] for name in RULE_KEY),
        periods.valid_from <= sales.created_at,
        periods.valid_until.isNull() | (sales.created_at < periods.valid_until),
    ]
    return sales.join(periods, join_conditions, "left").select(
        sales["*"], "rate_in_force"
    )
