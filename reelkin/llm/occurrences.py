"""Find duplicate fingerprints in a corpus that has roughly one fingerprint per word.

An occurrence is a fingerprint (``name``, plus an optional second hash, ``check``) at position ``place`` in a ``doc``.
Shuffling one Spark row per occurrence would move several times the corpus size, so occurrences are batched into
packets: one row holds everything that one block of documents sends to one partition (``part``), and a task holds
one partition in memory at a time. With very many partitions, the shuffle runs in two stages to keep packets large.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from reelkin.llm.text_arrays import (
    Texts,
    is_group_start,
    in_duplicate_group,
    mix64,
    pair_hashes,
)
from reelkin.session import get_task_count

FIELDS = {
    "name": np.uint64,
    "check": np.uint64,
    "doc": np.int64,
    "place": np.int32,
    "recurs": np.bool_,
}
PACKET_SCHEMA = "part int, size bigint, " + ", ".join(
    f"`{field}` binary" for field in FIELDS
)

# Above this many partitions, a task processes several of them sequentially.
MAX_TASKS = 200_000

# Maximum partitions a block sends to directly. A second stage reshuffles all data, so it only pays off above this.
FANOUT = 4096

# Ids are hashed to partitions with one step of a Lehmer generator, which SQL and NumPy compute identically.
_MODULUS, _MULTIPLIER = 2**31 - 1, 1_583_458_089
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

Occurrences = dict[str, np.ndarray]

# Flags duplicate occurrences, given their document ids and the start index and size of each fingerprint group.
DuplicateRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Maps each occurrence to its destination partition, given the number of partitions.
Partitioner = Callable[[Occurrences, int], np.ndarray]


def anywhere(docs: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(sizes > 1, sizes)


def in_another_document(
    docs: np.ndarray, firsts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.repeat(
        np.minimum.reduceat(docs, firsts) != np.maximum.reduceat(docs, firsts), sizes
    )


def in_earlier_document(
    docs: np.ndarray, firsts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return docs > np.repeat(np.minimum.reduceat(docs, firsts), sizes)


def partition_count(
    spark: SparkSession, total_size: float | None, partition_size: int
) -> int:
    """Return a partition count that limits partitions to about ``partition_size`` and gives every task work."""
    return max(math.ceil((total_size or 0) / partition_size), get_task_count(spark))


def partition_ids(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Map each 64-bit hash to a partition by its high bits, so those bits compress well within a packet."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(
        np.min_scalar_type(parts)
    )


def group_by_partition(df: DataFrame, parts: int) -> GroupedData:
    """Group rows by ``part``, distributing the partitions evenly across tasks."""
    return df.repartitionById(min(parts, MAX_TASKS), "part").groupBy("part")


def select_rows(found: Occurrences, rows: np.ndarray) -> Occurrences:
    return {field: column[rows] for field, column in found.items()}


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes occurrences to ``districts * lanes`` partitions using the ``address`` partitioner.

    There are ``districts`` groups of ``lanes`` partitions each. When ``lanes`` exceeds 1, a block sends one packet
    to each group, always at the same offset within the group. The receiving partition then redistributes the data
    within its group. Each stage has a fan-out of about the square root of the partition count.
    """

    address: Partitioner
    districts: int
    lanes: int

    @classmethod
    def to(
        cls, parts: int, partitioner: Partitioner, fanout: int = FANOUT
    ) -> ShuffleRoute:
        """Create a route with at least ``parts`` partitions."""
        group_size = 1 if parts <= fanout else math.isqrt(parts)
        return cls(partitioner, math.ceil(parts / group_size), group_size)

    @property
    def parts(self) -> int:
        return self.districts * self.lanes

    def sent(self, found: Occurrences) -> pa.RecordBatch:
        """Build one block's packets. The in-group offset derives from its content, so retries are deterministic."""
        destinations = self.address(found, self.parts)
        if self.lanes == 1:
            return packed(found, destinations)
        return packed(
            found,
            destinations
            - destinations % self.lanes
            + int(_occurrence_ids(found).sum()) % self.lanes,
        )

    def relayed(self, packets: pa.Table) -> pa.RecordBatch:
        """Build the second-stage packets from those that one partition received in the first stage."""
        occurrences = unpacked(packets)
        partition_id = packets["part"][0].as_py()
        return packed(
            occurrences,
            partition_id
            - partition_id % self.lanes
            + self.address(occurrences, self.parts) % self.lanes,
        )

    def delivered(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets built by :meth:`sent` and group them by destination partition."""

        def relay(received: pa.Table) -> pa.Table:
            return pa.table(self.relayed(received))

        if self.lanes > 1:
            packets = group_by_partition(packets, self.parts).applyInArrow(
                relay, PACKET_SCHEMA
            )
        return group_by_partition(packets, self.parts)


def by_document(found: Occurrences, parts: int) -> np.ndarray:
    """Partition occurrences by document id."""
    return (found["doc"] % _MODULUS * _MULTIPLIER % _MODULUS % parts).astype(
        np.min_scalar_type(parts)
    )


def group_documents_by_partition(docs: DataFrame, parts: int) -> GroupedData:
    """Group documents by the partition that :func:`by_document` assigns to their occurrences."""
    partition_expr = (
        f"int(pmod(doc_id, {_MODULUS}) * {_MULTIPLIER} % {_MODULUS} % {parts}) AS part"
    )
    return group_by_partition(docs.selectExpr("*", partition_expr), parts)


def fingerprint_partitioner(rule: DuplicateRule) -> Partitioner:
    """Return a partitioner that co-locates equal fingerprints and also updates ``recurs`` in place.

    Duplicates detected within a block or relay partition are already resolved and can go to any partition, as long
    as one representative is still routed by fingerprint. This avoids skew: a fingerprint present in every document
    adds only one occurrence per sender to its partition.
    """

    def assign_partitions(found: Occurrences, parts: int) -> np.ndarray:
        rows, group_starts, group_sizes = _judge(found, rule)
        occurrence_ids = _occurrence_ids(
            {field: found[field][rows] for field in ("doc", "place")}
        )
        ranks = np.where(found["recurs"][rows], occurrence_ids, 0)
        can_redistribute = ranks > np.repeat(
            np.minimum.reduceat(ranks, group_starts), group_sizes
        )
        partition_keys = found["name"].copy()
        partition_keys[rows[can_redistribute]] = mix64(occurrence_ids[can_redistribute])
        return partition_ids(partition_keys, parts)

    return assign_partitions


def find_duplicate_occurrences(packets: pa.Table, rule: DuplicateRule) -> Occurrences:
    """Return the duplicates among the occurrences that :func:`fingerprint_partitioner` routed to one partition."""
    occurrences = unpacked(packets)
    _judge(occurrences, rule)
    return select_rows(occurrences, np.flatnonzero(occurrences.pop("recurs")))


def packed(found: Occurrences, destinations: np.ndarray) -> pa.RecordBatch:
    """Serialize occurrences into one ``PACKET_SCHEMA`` row per destination.

    Columns are split into byte planes to improve shuffle compression.
    """
    order = np.argsort(destinations, kind="stable")
    offsets = np.append(np.flatnonzero(is_group_start(destinations[order])), len(order))
    columns = {
        "part": destinations[order[offsets[:-1]]].astype(np.int32),
        "size": np.diff(offsets),
    }
    columns |= {field: pa.nulls(len(offsets) - 1, pa.binary()) for field in FIELDS}
    for field, column in found.items():
        planes = column.take(order).view(np.uint8).reshape(-1, column.itemsize).T.copy()
        payloads = [
            planes[:, start:end].tobytes() for start, end in pairwise(offsets.tolist())
        ]
        columns[field] = pa.array(payloads, pa.binary())
    return pa.record_batch(columns)


def unpacked(packets: pa.Table) -> Occurrences:
    """Deserialize all occurrences from the ``PACKET_SCHEMA`` rows of one partition."""
    occurrences = {}
    for field, dtype in FIELDS.items():
        if not packets[field].null_count:
            payloads, width = (
                Texts.of(packets[field].combine_chunks()),
                np.dtype(dtype).itemsize,
            )
            planes = [
                payloads.data[start:end].reshape(width, -1)
                for start, end in pairwise(payloads.bounds.tolist())
            ]
            occurrences[field] = (
                np.column_stack(list(np.concatenate(planes, axis=1)))
                .view(dtype)
                .ravel()
            )
    return occurrences


def _occurrence_ids(found: Occurrences) -> np.ndarray:
    return pair_hashes(found["doc"].view(np.uint64), found["place"].astype(np.uint64))


def _judge(
    found: Occurrences, rule: DuplicateRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update ``recurs`` in place and return candidate rows grouped by fingerprint, with group starts and sizes.

    Most fingerprints are unique. Sorting 64-bit keys that pack a partial hash with the row index finds the
    possible duplicates quickly.
    """
    num_rows = len(found["name"])
    row_bits = np.uint64(num_rows.bit_length())
    keys = np.sort(
        found["name"] * _HASH_MULTIPLIER >> row_bits << row_bits
        | np.arange(num_rows, dtype=np.uint64)
    )
    start_mask = is_group_start(keys >> row_bits)
    candidates = np.flatnonzero(in_duplicate_group(start_mask))
    rows, start_mask = (
        keys[candidates].view(np.int64) & (1 << int(row_bits)) - 1,
        start_mask[candidates],
    )
    fingerprints = [found[field][rows] for field in ("check", "name") if field in found]
    if not np.array_equal(start_mask, is_group_start(*fingerprints)):
        order = np.lexsort(fingerprints)
        rows, start_mask = rows[order], is_group_start(
            *(column[order] for column in fingerprints)
        )
    group_starts = np.flatnonzero(start_mask)
    group_sizes = np.diff(group_starts, append=len(rows))
    found.setdefault("recurs", np.zeros(num_rows, bool))[rows] |= rule(
        found["doc"][rows], group_starts, group_sizes
    )
    return rows, group_starts, group_sizes
