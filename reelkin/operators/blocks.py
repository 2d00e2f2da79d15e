"""Process large blocks of narrow rows, shuffling them as compressed Arrow batches.

In a row-based shuffle, a few ids and a rating take about three times as much space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.arrays import run_starts, sort_keys
from reelkin.session import prepare_workers

# Each task buffers this many bytes before splitting rows by block, so each chunk is large enough to compress well.
_TARGET_BATCH_BYTES = 48 << 20


def apply_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` into ``num_blocks`` blocks, and apply ``func`` to each block."""

    def split_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            block_ids, chunks = zip(
                *split_by(batch.drop_columns("block"), batch["block"].to_numpy())
            )
            yield pa.record_batch(
                {
                    "block": pa.array(block_ids, pa.int32()),
                    "share": list(map(_serialize_rows, chunks)),
                }
            )

    def deserialize_and_apply(serialized: pa.Table) -> pa.Table:
        return func(
            pa.concat_tables(
                pa.ipc.open_stream(chunk.as_py()).read_all()
                for chunk in serialized["share"]
            )
        )

    prepare_workers(rows.sparkSession)
    with_block_ids = rows.withColumn("block", F.pmod(F.hash(*keys), F.lit(num_blocks)))
    serialized = with_block_ids.mapInArrow(
        split_and_serialize, "block int, share binary"
    ).repartitionById(num_blocks, "block")
    return serialized.groupBy("block").applyInArrow(deserialize_and_apply, schema)


def split_by(
    rows: pa.Table | pa.RecordBatch, group_ids: np.ndarray
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """Split ``rows`` by their non-negative ``group_ids``, yielding each distinct id with its rows."""
    order, group_ids = sort_keys(group_ids.astype(np.int64))
    rows = rows.take(order)
    for start, end in pairwise([*run_starts(group_ids), len(group_ids)]):
        yield int(group_ids[start]), rows[start:end]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TARGET_BATCH_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()
