"""Running totals over a stream of sales.

Spark keeps one state row per day or discount code and partially aggregates within each task, so
hot keys do not cause skew. Each micro-batch emits updated totals for the keys that it changed.
Upserting those totals is idempotent, so a restart never double-counts a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators import code_usage, summaries
from tillwatch.runtime.scratch import staged
from tillwatch.runtime.session import shuffle_partitions
from tillwatch.sources.folders import stream_table
from tillwatch.sources.store import Store
from tillwatch.streaming.sink import write_stream_to_store
from tillwatch.tables import DISCOUNT_COUNTERS, DAILY_TOTALS, DISCOUNT_RULES, SALES


def start_daily_totals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Maintain one row per day in ``daily_totals``. A late sale updates the row for its sale date.

    Dates have low cardinality at any data volume, so a few ``state_partitions`` are enough.
    """

    def upsert_totals(store: Store, updated_totals: DataFrame) -> None:
        store.upsert(DAILY_TOTALS, updated_totals)

    totals = summaries.aggregate_daily_sales(stream_table(spark, input_dir, SALES))
    with shuffle_partitions(spark, state_partitions):
        return write_stream_to_store(
            totals, store_dir, "daily_totals", upsert_totals, interval
        )


def start_discount_usage(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain one row per known code in ``discount_counters``, including its uses over the cap.

    A rule change is reflected the next time its code is used. ``state_partitions`` is fixed when
    the query first starts, and defaults to the number of cores in the cluster.
    """

    def upsert_counters(store: Store, updated_counts: DataFrame) -> None:
        # Spark commits state only for fully consumed partitions, which a join would not guarantee.
        with staged(updated_counts) as staged_counts:
            store.upsert(
                DISCOUNT_COUNTERS,
                code_usage.counters(staged_counts, store.read(DISCOUNT_RULES)),
            )

    counts = code_usage.count_uses(stream_table(spark, input_dir, SALES))
    with shuffle_partitions(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    ):
        return write_stream_to_store(
            counts, store_dir, "discount_usage", upsert_counters, interval
        )
