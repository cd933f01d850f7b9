"""A ``foreachBatch`` sink that writes a stream to the audit store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.markers import ConcurrentWrite
from tillwatch.sources.store import Store

MAX_COMMIT_ATTEMPTS = 3


def write_stream_to_store(
    stream: DataFrame,
    store_dir: str,
    checkpoint_name: str,
    process_batch: Callable[[Store, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes atomically.

    The store is refreshed for every batch, so a running query picks up rule changes. Spark replays
    the last batch after an interruption, so ``process_batch`` must be idempotent.

    Args:
        checkpoint_name: the name of the query's checkpoint directory inside the store.
        interval: the trigger interval, such as ``"5 minutes"``. If omitted, the query processes
            all available input and stops.
    """
    store = Store(stream.sparkSession, store_dir)

    def write_batch(batch: DataFrame, _: int) -> None:
        for attempt in range(1, MAX_COMMIT_ATTEMPTS + 1):
            store.refresh()
            process_batch(store, batch)
            try:
                return store.commit()
            except ConcurrentWrite:
                if attempt == MAX_COMMIT_ATTEMPTS:
                    raise

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store_dir}/_progress/{checkpoint_name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
