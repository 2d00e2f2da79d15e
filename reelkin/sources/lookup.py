"""Look up a batch's keys in a large stored table without a full scan or a shuffle of unrelated rows.

A summary of the keys prunes at three levels: hash buckets select the partitions to read, range predicates for small
key sets let Parquet skip pages, and a Bloom filter drops nearly all remaining non-matching rows during the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelkin.scratch import CLEANUP_SETTINGS
from reelkin.session import settings_applied

# Bucket counts are powers of two up to this limit, so a batch's bucket IDs can be computed once for all counts.
MAX_BUCKETS = 1 << 20

# Maximum Bloom filter size (8 MB). The false positive rate is 5% at ten million keys and rises beyond that.
MAX_FILTER_WORDS = 1 << 20

# Maximum number of key ranges pushed down to a scan. With far more keys than this, they would prune nothing.
MAX_RANGES = 64

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(({{0}} >>> {shift}) & 63))" for shift in (40, 46, 52, 58)
)


@dataclass(frozen=True)
class KeyFilter:
    """An approximate membership predicate for a set of keys, together with the ``buckets`` of those keys.

    The predicate has no false negatives and few false positives. It depends only on the key columns,
    so all rows with the same key get the same result in every table.
    """

    columns: list[str]
    buckets: np.ndarray
    condition: Column

    @classmethod
    def of(cls, keys_df: DataFrame, max_ranges: int = MAX_RANGES) -> KeyFilter:
        """Build a filter from any number of keys using a single aggregation with a bounded result size.

        The first key column must be numeric or a date.
        """
        leading_col = keys_df.columns[0]
        hash_expr = _hash_sql(keys_df, keys_df.columns)
        slots = f"explode(array({hash_expr} & {MAX_FILTER_WORDS - 1}, ~{bucket_sql(keys_df, leading_col)})) AS slot"
        with settings_applied(keys_df.sparkSession, CLEANUP_SETTINGS):
            summary = (
                keys_df.dropna()
                .selectExpr(
                    slots, f"{_BLOOM_MASK_SQL.format(hash_expr)} AS bits", leading_col
                )
                .selectExpr(
                    "slot", "bits", f"if(slot < 0, {leading_col}, NULL) AS value"
                )
                .groupBy("slot")
                .agg(
                    F.bit_or("bits").alias("bits"),
                    F.min("value").alias("low"),
                    F.max("value").alias("high"),
                )
                .toArrow()
            )
        slots = summary["slot"].to_numpy()
        bits = summary["bits"].to_numpy()
        buckets = ~slots[slots < 0]
        condition = _build_bloom_predicate(
            keys_df, slots[slots >= 0], bits[slots >= 0], buckets
        )
        if len(buckets) <= 4 * max_ranges:
            bounds = sorted(
                zip(
                    *summary.filter(slots < 0)
                    .select(["low", "high"])
                    .to_pydict()
                    .values()
                )
            )
            predicates = (
                F.col(leading_col).between(*key_range)
                for key_range in _merge_ranges(bounds, max_ranges)
            )
            condition &= reduce(or_, predicates, F.lit(False))
        return cls(keys_df.columns, buckets, condition)


def bucket_sql(df: DataFrame, column: str, num_buckets: int = MAX_BUCKETS) -> str:
    """Return a SQL expression that hashes ``column`` into one of ``num_buckets`` buckets."""
    return f"int({_hash_sql(df, [column])} & {num_buckets - 1})"


def _hash_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL hash expression, casting integers to bigint so that the hash is independent of their width."""
    widened = (
        (
            f"bigint({name})"
            if isinstance(df.schema[name].dataType, IntegralType)
            else name
        )
        for name in columns
    )
    return f"xxhash64({', '.join(widened)})"


def _build_bloom_predicate(
    keys_df: DataFrame, slots: np.ndarray, bits: np.ndarray, buckets: np.ndarray
) -> Column:
    """Build a predicate that tests a row against both the Bloom filter, sized to fit the keys, and the bucket bitmap.

    Both are packed into one array that is sent to each task once. Unlike a literal, it is not inlined in the plan.
    """
    size = min(1 << len(slots).bit_length(), MAX_FILTER_WORDS)
    words = np.zeros(size + MAX_BUCKETS // 64, np.int64)
    np.bitwise_or.at(
        words,
        np.append(slots % size, size + buckets // 64),
        np.append(bits, 1 << buckets % 64),
    )
    bitmap_table = pa.table(
        {"unset": pa.ListArray.from_arrays([0, len(words)], ~words)}
    )
    inverted_bitmap = keys_df.sparkSession.createDataFrame(bitmap_table).scalar()
    hash_expr = _hash_sql(keys_df, keys_df.columns)
    bucket_expr = bucket_sql(keys_df, keys_df.columns[0])

    def has_all_bits(index_expr: str, mask_expr: str) -> Column:
        return (
            inverted_bitmap[F.expr(f"int({index_expr})")].bitwiseAND(F.expr(mask_expr))
            == 0
        )

    in_bucket = has_all_bits(
        f"{size} + ({bucket_expr} >> 6)", f"shiftleft(1L, {bucket_expr} & 63)"
    )
    return (
        has_all_bits(f"{hash_expr} & {size - 1}", _BLOOM_MASK_SQL.format(hash_expr))
        & in_bucket
    )


def _merge_ranges(bounds: Sequence[tuple], max_ranges: int) -> list[tuple]:
    """Merge the sorted ``bounds`` into at most ``max_ranges`` covering ranges, split at the widest gaps."""
    if not bounds:
        return []
    (min_value, max_value), gaps = bounds[0], []
    for low, high in bounds:
        if low > max_value:
            gaps.append((max_value, low))
        max_value = max(max_value, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    endpoints = [
        min_value,
        *(endpoint for gap in widest_gaps for endpoint in gap),
        max_value,
    ]
    return list(zip(endpoints[::2], endpoints[1::2]))
