"""Helpers for starting streaming queries and replaying stored deliveries through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelkin.scratch import new_scratch_path, scratch_scope
from reelkin.session import STATE_SETTINGS, settings_applied
from reelkin.sources.deliveries import (
    Delivery,
    BatchHandler,
    apply_once,
    split_by_load_date,
    split_by_line_number,
)
from reelkin.sources.store import Store

# Keyword arguments for DataStreamWriter.trigger. AVAILABLE_NOW processes all available data and then stops;
# {"processingTime": "1 minute"} keeps a stream running.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Starts a job's queries on a streaming DataFrame.
JobStarter = Callable[[DataFrame], Sequence[StreamingQuery]]


def stream_to_files(
    rows: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream to a Parquet directory exactly once. The checkpoint is stored in the same directory."""
    writer = rows.writeStream.format("parquet").trigger(**trigger)
    return writer.option("checkpointLocation", f"{path}/_checkpoint").start(path)


def stream_to_store(
    rows: DataFrame,
    store: Store,
    handler: BatchHandler,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply ``handler`` to each micro-batch in one commit. A store supports one stream and holds its checkpoint.

    Spark may replay the last batch on restart. The commit records the batch ID, which makes the write idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the batch so its stateful operators run exactly once, however often the handler reads it.
        with scratch_scope(store.spark):
            staging_path = new_scratch_path(store.spark, "batch")
            batch.write.parquet(staging_path)
            staged_batch = store.spark.read.schema(batch.schema).parquet(staging_path)
            apply_once(store, Delivery("stream", staged_batch, batch_id), handler)

    writer = (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with settings_applied(rows.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{store.path}/_checkpoint").start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def replay_table(table: DataFrame, start: JobStarter) -> None:
    """Backfill a streaming job by writing each delivery to a landing directory and resuming the job to process it."""
    spark = table.sparkSession
    landing_dir = new_scratch_path(spark, "inbox")
    for delivery in split_by_load_date(table):
        delivery.rows.write.mode("append").parquet(landing_dir)
        await_all(start(spark.readStream.schema(table.schema).parquet(landing_dir)))


def replay_lines(lines: DataFrame, start: JobStarter) -> None:
    """Backfill a streaming job like :func:`replay_table`, replaying archived lines as text files."""
    spark = lines.sparkSession
    landing_dir = new_scratch_path(spark, "inbox")
    for delivery in split_by_line_number(lines):
        delivery.rows.select("line").write.mode("append").text(landing_dir)
        await_all(start(spark.readStream.text(landing_dir, lineSep="\n")))
