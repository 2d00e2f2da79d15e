"""Count by key across a corpus, using map-side aggregation to reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.text_arrays import row_ranges

# Bytes of partial counts a task buffers before merging them. It flushes if the result still exceeds half this size.
BUFFER_BYTES = 24 << 20

_ROWS_PER_BATCH = 1 << 16


def count_by_key(
    docs: DataFrame,
    count_fn: Callable[[pa.RecordBatch], pa.Table],
    key_schema: str,
    held_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Sum ``n`` per key, where ``count_fn`` returns the ``key_schema`` columns and ``n`` for a block of documents.

    Counts are pre-aggregated, so even a hot key present in every document shuffles only one row per task per flush.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for rows in row_ranges(batch["text"]):
                buffer.append(count_fn(batch[rows]))
                if sum(table.nbytes for table in buffer) > held_bytes:
                    buffer = [_merge_counts(buffer)]
                    if buffer[0].nbytes > held_bytes // 2:
                        yield from buffer.pop().to_batches(_ROWS_PER_BATCH)
        if buffer:
            yield from _merge_counts(buffer).to_batches(_ROWS_PER_BATCH)

    partial_counts = docs.mapInArrow(count_partition, f"{key_schema}, n bigint")
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("n").alias("n")
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    *keys, _ = column_names = tables[0].column_names
    totals = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.select([*keys, "n_sum"]).rename_columns(column_names)
