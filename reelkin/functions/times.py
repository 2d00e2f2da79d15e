"""``TIMESTAMP_NTZ`` arithmetic that avoids the session time zone conversion in Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_slot(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket of width ``bucket_seconds`` that contains ``timestamp``."""
    return F.expr(
        f"({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL {bucket_seconds} SECONDS"
    )
