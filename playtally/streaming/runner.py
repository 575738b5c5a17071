"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.sources.lake import Lake


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: timedelta | None
) -> StreamingQuery:
    """Start the streaming query ``name``, resuming from its checkpoint in the lake if one exists.

    ``every`` is the processing-time trigger interval. If it is ``None``, the query processes all
    available data and then stops, which suits scheduled runs.
    """
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds():f} seconds")
    return writer.option(
        "checkpointLocation", lake.state_path(f"streams/{name}")
    ).start()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch id.

    On restart Spark may replay the last batch with the same id, so ``process_batch`` must be
    idempotent. The id includes the query id, so batches from a stream started with a new checkpoint
    are not mistaken for replays.
    """

    def process_with_id(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{epoch_id}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_with_id)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
