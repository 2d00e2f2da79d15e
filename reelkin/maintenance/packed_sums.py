"""Compressed block encoding that makes it practical to store, shuffle and aggregate the sums of all pairs.

Most pairs have a single co-rating, so there are few distinct tuples of sums. Each block stores its pairs in sorted
order, with delta-encoded ids and dictionary-encoded sums. The encoding is lossless.

A pair's ``bucket`` is derived from the lower of its two movie hashes. Stripes partition pairs by the same hash, so
each task writes a few large blocks. Blocks are shuffled by bucket, and a task holds about one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from reelkin.functions.arrays import (
    compress_arrays,
    decompress_arrays,
    run_starts,
    unique_with_inverse,
    sort_keys,
)
from reelkin.operators.pairing import PAIR
from reelkin.operators.stripes import Finalizer, hash_fraction
from reelkin.session import prepare_workers, get_task_count

BUCKETS = 1 << 14
PAIRS_PER_BATCH = 1 << 18

_BLOCK_SCHEMA = (
    "bucket int, thin boolean, pairs bigint, sizes array<bigint>, packed binary"
)
_ARROW_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "thin": pa.bool_(),
        "pairs": pa.int64(),
        "sizes": pa.list_(pa.int64()),
        "packed": "binary",
    }
)
_SETTLED, _WHOLE, _CHANGES = range(3)


class _PairArrays(NamedTuple):
    """Columnar pair data: bucket, owner (the movie that determines the bucket), partner, and sums as int64 bits."""

    buckets: np.ndarray
    owners: np.ndarray
    partners: np.ndarray
    sums: np.ndarray

    def ordered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort by owner and partner, and the composite pair keys in that order."""
        (_, owners), (unique_partners, partners) = unique_with_inverse(
            self.owners
        ), unique_with_inverse(self.partners)
        return sort_keys(owners * len(unique_partners) + partners)


@dataclass(frozen=True)
class PairSumsCodec:
    """Block codec for rows whose ``schema`` has two integer ids, ``co_ratings`` and further bigint or double sums.

    Pairs of distinct movies with at most ``thin_support`` co-ratings are stored in separate blocks flagged ``thin``.
    """

    schema: StructType
    thin_support: int

    @property
    def finish(self) -> Finalizer:
        """The finalizer that encodes record batches as blocks."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _batch_by_pair_count(
                (batch.num_rows, [batch]) for batch in batches
            ):
                a, b, *sums = (
                    column.to_numpy() for column in pa.concat_batches(chunk).columns
                )
                a, b = a.astype(np.int64), b.astype(np.int64)
                hashes = hash_fraction(a), hash_fraction(b)
                buckets = (np.minimum(*hashes) * BUCKETS).astype(np.int64)
                in_order = np.less_equal(*hashes)
                pairs = _PairArrays(
                    buckets,
                    np.where(in_order, a, b),
                    np.where(in_order, b, a),
                    _to_bit_matrix(sums),
                )
                yield self._blocks(pairs, pairs.ordered()[0])

        return pack, _BLOCK_SCHEMA

    def packed(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` as blocks without a shuffle."""
        prepare_workers(df.sparkSession)
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        ).mapInArrow(*self.finish)

    def unpacked(self, blocks: DataFrame) -> DataFrame:
        """Decode ``blocks`` into rows."""
        schema = to_arrow_schema(self.schema)

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _batch_by_pair_count(
                (block["pairs"], [block]) for block in _iter_blocks(batches)
            ):
                _, *ids, sums = _decode_blocks(chunk)
                yield pa.record_batch(
                    [np.minimum(*ids), np.maximum(*ids), *self._columns(sums)],
                    schema=schema,
                )

        prepare_workers(blocks.sparkSession)
        return blocks.mapInArrow(unpack, self.schema)

    def merged(
        self, compacted: DataFrame, overrides: DataFrame, deltas: DataFrame
    ) -> DataFrame:
        """Merge blocks into one entry per pair: its sums from ``overrides``, or else ``compacted``, plus ``deltas``.

        Pairs whose sums are all zero are dropped.
        """

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buckets = (
                list(blocks)
                for _, blocks in groupby(_iter_blocks(batches), itemgetter("bucket"))
            )
            for chunk in _batch_by_pair_count(
                (sum(block["pairs"] for block in blocks), blocks) for blocks in buckets
            ):
                pairs = _decode_blocks(chunk)
                order, keys = pairs.ordered()
                roles = np.repeat(
                    [block["role"] for block in chunk],
                    [block["pairs"] for block in chunk],
                )[order]
                starts = run_starts(keys)
                has_override = np.repeat(
                    np.logical_or.reduceat(roles == _WHOLE, starts),
                    np.diff(starts, append=len(keys)),
                )
                terms = pairs.sums.take(order, axis=0)
                terms[has_override & (roles == _SETTLED)] = 0
                sums = [
                    np.add.reduceat(column, starts) for column in self._columns(terms)
                ]
                totals = _PairArrays(
                    *(column[order[starts]] for column in pairs[:3]),
                    _to_bit_matrix(sums),
                )
                if len(
                    nonzero_rows := np.flatnonzero(
                        np.any([column != 0 for column in sums], axis=0)
                    )
                ):
                    yield self._blocks(totals, nonzero_rows)

        parts = {_SETTLED: compacted, _WHOLE: overrides, _CHANGES: deltas}
        compacted, overrides, deltas = (
            blocks.withColumn("role", F.lit(role)) for role, blocks in parts.items()
        )
        partitioned = (
            compacted.union(overrides)
            .union(deltas)
            .repartition(2 * get_task_count(compacted.sparkSession), "bucket")
        )
        return partitioned.sortWithinPartitions("bucket").mapInArrow(
            merge, _BLOCK_SCHEMA
        )

    def _columns(self, sums: np.ndarray) -> list[np.ndarray]:
        dtypes = (
            np.float64 if field.dataType == DoubleType() else np.int64
            for field in self.schema.fields[2:]
        )
        return [column.view(dtype) for column, dtype in zip(sums.T, dtypes)]

    def _blocks(self, pairs: _PairArrays, order: np.ndarray) -> pa.RecordBatch:
        """Encode the pairs indexed by ``order`` as one block per bucket and ``thin`` flag."""
        thin = (pairs.sums[:, 0] <= self.thin_support) & (
            pairs.owners != pairs.partners
        )
        block_ids = (2 * pairs.buckets + thin).astype(np.min_scalar_type(2 * BUCKETS))
        order = order[np.argsort(block_ids[order], kind="stable")]
        as_bytes = pa.Array.from_buffers(
            pa.binary(pairs.sums[0].nbytes), len(thin), [None, pa.py_buffer(pairs.sums)]
        )
        codes = as_bytes.dictionary_encode().indices.to_numpy()[order]
        block_ids = block_ids[order].astype(np.int64)
        owners = pairs.owners[order]
        partners = pairs.partners[order]
        # Dictionary codes are assigned in order of first appearance, so each block gets a contiguous range.
        codes = (
            pa.array(block_ids * len(order) + codes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        row_by_code = np.empty(codes.max() + 1, np.int64)
        row_by_code[codes] = order
        dictionary = pairs.sums.take(row_by_code, axis=0)
        starts = run_starts(block_ids)
        gaps = [np.diff(ids, prepend=0) for ids in (owners, partners)]
        gaps[0][starts], gaps[1][starts] = owners[starts], partners[starts]
        spans = pairwise([*starts.tolist(), len(order)])
        code_spans = pairwise([*codes[starts], len(dictionary)])
        blocks = []
        for block_id, (start, end), (low, high) in zip(
            block_ids[starts].tolist(), spans, code_spans
        ):
            arrays = [
                gaps[0][start:end],
                gaps[1][start:end],
                codes[start:end] - low,
                dictionary[low:high].T.ravel(),
            ]
            blocks.append(
                (
                    block_id // 2,
                    bool(block_id % 2),
                    end - start,
                    list(map(len, arrays)),
                    compress_arrays(arrays),
                )
            )
        return pa.record_batch(
            list(map(list, zip(*blocks))), schema=_ARROW_BLOCK_SCHEMA
        )


def prune_blocks(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``blocks`` to the buckets that could contain any of ``pairs``."""
    return blocks.join(
        F.broadcast(pairs.select(_bucket_column()).distinct()), "bucket", "left_semi"
    )


def _bucket_column() -> Column:
    min_hash = F.least(*(hash_fraction(F.col(name).cast("bigint")) for name in PAIR))
    return (min_hash * BUCKETS).cast("int").alias("bucket")


def _to_bit_matrix(columns: list[np.ndarray]) -> np.ndarray:
    return np.stack([column.view(np.int64) for column in columns], axis=1)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (block for batch in batches for block in batch.to_pylist())


def _batch_by_pair_count(parts: Iterable[tuple[int, list]]) -> Iterator[list]:
    """Buffer (pair count, items) parts, flushing the items on reaching ``PAIRS_PER_BATCH`` pairs and at the end."""
    buffer, total = [], 0
    for pair_count, part in parts:
        buffer += part
        total += pair_count
        if total >= PAIRS_PER_BATCH:
            yield buffer
            buffer, total = [], 0
    if total:
        yield buffer


def _decode_blocks(blocks: list[dict]) -> _PairArrays:
    parts = []
    for block in blocks:
        owner_gaps, partner_gaps, codes, dictionary = decompress_arrays(
            block["sizes"], block["packed"]
        )
        sums = dictionary.reshape(-1, codes.max() + 1).T.take(codes, axis=0)
        parts.append(
            (
                np.full(len(codes), block["bucket"]),
                owner_gaps.cumsum(),
                partner_gaps.cumsum(),
                sums,
            )
        )
    return _PairArrays(*map(np.concatenate, zip(*parts)))
