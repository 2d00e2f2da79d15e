"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkin.maintenance.upserts import append_ratings
from reelkin.sources.store import Store
from reelkin.sources.text_files import (
    COLON,
    FileFormat,
    get_valid_ratings,
    parse_rating_text,
    get_rejected_lines,
)
from reelkin.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    stream_to_files,
    stream_to_store,
)


def quarantine_path(store: Store) -> str:
    """Return the Parquet directory where :func:`start_loading` writes rejected lines."""
    return f"{store.path}/quarantine"


def start_loading(
    text: DataFrame,
    store: Store,
    file_format: FileFormat = COLON,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append deduplicated ratings from ``readStream.text`` to the ``ratings`` table and quarantine invalid lines."""
    parsed = parse_rating_text(text, file_format)
    return [
        stream_to_store(
            _deduplicate_stream(get_valid_ratings(parsed)),
            store,
            append_ratings,
            trigger,
            "update",
        ),
        stream_to_files(get_rejected_lines(parsed), quarantine_path(store), trigger),
    ]


def _deduplicate_stream(ratings: DataFrame) -> DataFrame:
    """Deduplicate rows within and across micro-batches. Requires update output mode.

    A streaming ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. Duplicates can arrive arbitrarily late, so there is no watermark.
    In a stream, ``current_timestamp`` identifies the micro-batch and is stable across retries.
    """
    return (
        ratings.withColumn("batch", F.current_timestamp())
        .groupBy(*ratings.columns)
        .agg(F.expr("min(batch) = max(batch) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
