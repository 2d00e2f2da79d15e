"""Remove long byte strings that occur more than once in a corpus, using suffix arrays (following Lee et al., ACL 2022).

Duplicates within a shard are found from its suffix array and LCP array. Merging full suffix arrays would require
sending every shard's text to every other shard, so a lossless sample is merged instead:

1. Equal windows have equal *anchors*, which are short content-defined substrings. A first pass finds duplicate anchors.
2. Each shard emits a sorted run of the suffixes at its duplicate anchors, with their surrounding bytes. Each task
   merges the runs from its shards and partitions the suffixes by anchor. If an anchor is too frequent for one
   partition (a hot key), its windows are sent individually and partitioned by the full window instead.
3. Each partition merges the runs it receives and compares the windows byte for byte.

Hashes only determine where suffixes are compared, never whether they are equal.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm import occurrences, spans
from reelkin.llm.corpus import blockwise_udf, deduplicate_by_key, join_by_doc_id
from reelkin.llm.suffix_arrays import lcp_array, minimizers, suffix_array
from reelkin.llm.suffix_runs import SPAN_DTYPE, RunMerger, SuffixRuns, make_spans
from reelkin.llm.text_arrays import (
    Texts,
    is_group_start,
    in_duplicate_group,
    concat_ranges,
    row_ranges,
    span_hashes,
)
from reelkin.operators.skew import find_hot_keys
from reelkin.scratch import materialize, self_cleaning

# Sized so that a shard's arrays fit in the CPU cache.
SHARD_BYTES = 65_000
SUFFIXES_PER_PARTITION = 50_000

# Bytes of input text per anchor packet and per anchor partition.
_SHUFFLE_BUFFER_BYTES = 1 << 23
_BYTES_PER_ANCHOR_PARTITION = 1 << 25

_RUNS_SCHEMA = "part int, suffixes binary, repeats binary"
_SPAN_ROW_SCHEMA = "doc_id bigint, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = SHARD_BYTES,
    suffixes_per_part: int = SUFFIXES_PER_PARTITION,
) -> DataFrame:
    """Find every byte of ``text`` covered by a ``window``-byte substring that also occurs elsewhere.

    Adds ``removed``, the merged spans of those bytes as half-open UTF-8 offsets, and ``kept_bytes``, the remainder,
    which is binary because a span may end mid-character. All occurrences are removed, including overlapping ones
    and those within the same document. Matches never cross document boundaries.

    Null texts produce null bytes and no spans, texts shorter than the window are unchanged, and very long texts are
    split across shards. Null and duplicate ids are handled by :func:`deduplicate_by_key`. Existing ``removed`` and
    ``kept_bytes`` columns are overwritten, and all others pass through. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_key(docs)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    removals = _find_removals(texts, SuffixRuns(window), shard_bytes, suffixes_per_part)
    annotated = join_by_doc_id(docs, removals).withColumn(
        "removed", F.coalesce("removed", F.array().cast(spans.SPANS_SCHEMA))
    )
    return annotated.withColumn(
        "kept_bytes", blockwise_udf(_remove_byte_spans, "binary")("text", "removed")
    )


@self_cleaning
def _find_removals(
    docs: DataFrame, runs: SuffixRuns, shard_bytes: int, suffixes_per_part: int
) -> DataFrame:
    anchors = materialize(_find_duplicate_anchors(docs, runs, shard_bytes))
    hot_anchors = find_hot_keys(anchors, ["name"], suffixes_per_part)
    anchors_by_doc = materialize(
        anchors.join(hot_anchors, "name", "left")
        .selectExpr(
            "doc_id", "place", "if(key_rows IS NULL, NULL, place) AS crowded_at"
        )
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(struct(place, crowded_at IS NOT NULL AS crowded)) AS anchors"
            ),
            F.least(
                F.count("crowded_at") * runs.reach,
                F.max("crowded_at") - F.min("crowded_at") + runs.reach,
            ).alias("singles"),
        )
    )
    num_anchors, num_hot_windows = anchors_by_doc.agg(
        F.sum(F.size("anchors")), F.sum("singles")
    ).first()
    # Hot-anchor windows need separate partitions, or a window could match itself via another anchor.
    anchor_partitions = range(
        occurrences.partition_count(docs.sparkSession, num_anchors, suffixes_per_part)
    )
    window_partitions = range(
        anchor_partitions.stop,
        anchor_partitions.stop + math.ceil((num_hot_windows or 0) / suffixes_per_part),
    )
    # A sort-merge join orders the texts by id, so a retried task produces the same shards.
    shard_input = docs.join(
        anchors_by_doc.drop("singles").hint("merge"), "doc_id", "left"
    )

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _ShuffleBuffer(runs, anchor_partitions, window_partitions)
        for batch in batches:
            for shard_output in _index_shards(batch, runs, shard_bytes):
                buffer.add(*shard_output)
                if len(buffer) >= suffixes_per_part:
                    yield buffer.sent()
        yield buffer.sent()

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_runs_to_spans(batches, runs)

    def merge_doc_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends = spans.flatten_spans(batch["spans"])
            yield from spans.build_removals(
                batch["doc_id"].to_numpy()[rows], starts, ends
            ).to_batches()

    partitioned_runs = occurrences.group_by_partition(
        shard_input.mapInArrow(build_runs, _RUNS_SCHEMA), window_partitions.stop
    )
    duplicate_spans = partitioned_runs.applyInArrow(merge_runs, _SPAN_ROW_SCHEMA)
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return spans_by_doc.mapInArrow(merge_doc_spans, spans.REMOVALS_SCHEMA)


def _iter_shards(
    texts: Texts, window: int, shard_bytes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard's offset, its bytes, and a mask of the start positions of windows that fit within one text.

    Each shard overlaps the next by enough bytes to contain the last window that starts in it.
    """
    for offset in range(0, len(texts.data), shard_bytes):
        data = texts.data[offset : offset + shard_bytes + window - 1]
        text_ends = (
            texts.bounds[
                slice(*np.searchsorted(texts.bounds, [offset, offset + len(data)]))
            ]
            - offset
        )
        lengths = np.diff(text_ends, prepend=0, append=len(data))
        tails = np.minimum(lengths, window - 1)
        yield offset, data, np.tile([True, False], len(tails)).repeat(
            np.column_stack([lengths - tails, tails]).ravel()
        )


def _find_duplicate_anchors(
    docs: DataFrame, runs: SuffixRuns, shard_bytes: int
) -> DataFrame:
    """Return the ``doc_id``, ``place`` and ``name`` of each anchor whose fingerprint occurs more than once."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    num_partitions = occurrences.partition_count(
        docs.sparkSession, total_bytes, _BYTES_PER_ANCHOR_PARTITION
    )
    route = occurrences.ShuffleRoute.to(
        num_partitions, occurrences.fingerprint_partitioner(occurrences.anywhere)
    )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_ranges(batch["text"], _SHUFFLE_BUFFER_BYTES):
                yield route.sent(_extract_anchors(batch[rows], runs, shard_bytes))

    def find_duplicates(packets: pa.Table) -> pa.Table:
        duplicates = occurrences.find_duplicate_occurrences(
            packets, occurrences.anywhere
        )
        return pa.table(
            {
                "doc_id": duplicates["doc"],
                "place": duplicates["place"],
                "name": duplicates["name"].view(np.int64),
            }
        )

    packets = route.delivered(docs.mapInArrow(emit_packets, occurrences.PACKET_SCHEMA))
    return packets.applyInArrow(
        find_duplicates, "doc_id bigint, place int, name bigint"
    )


def _extract_anchors(
    block: pa.RecordBatch, runs: SuffixRuns, shard_bytes: int
) -> occurrences.Occurrences:
    texts = Texts.of(block["text"])
    shard_anchors = [np.empty(0, np.int64)]
    for offset, data, is_window_start in _iter_shards(texts, runs.window, shard_bytes):
        anchor_starts = minimizers(data, runs.window, runs.anchor)
        anchor_starts = anchor_starts[is_window_start[: len(anchor_starts)]]
        shard_anchors.append(
            offset + anchor_starts[is_group_start(anchor_starts)].astype(np.int64)
        )
    positions = np.concatenate(shard_anchors)
    positions = positions[is_group_start(positions)]
    rows = texts.rows_at(positions)
    return {
        "name": span_hashes(texts.data, positions, positions + runs.anchor),
        "doc": block["doc_id"].to_numpy()[rows],
        "place": (positions - texts.bounds[rows]).astype(np.int32),
    }


def _index_shards(
    batch: pa.RecordBatch, runs: SuffixRuns, shard_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each shard in a batch, yield its local duplicate spans, its anchor run and its run of hot-anchor windows."""
    texts = Texts.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    positions, is_hot = (
        field.to_numpy(zero_copy_only=False)
        for field in batch["anchors"].flatten().flatten()
    )
    anchors = positions + np.repeat(
        texts.bounds[:-1], batch["anchors"].value_lengths().fill_null(0).to_numpy()
    )
    hot_anchors = np.sort(anchors[is_hot])
    anchors = np.sort(anchors[~is_hot])
    hot_ranges = np.array(spans.merge_spans(hot_anchors - runs.reach, hot_anchors + 1))

    for offset, data, is_window_start in _iter_shards(texts, runs.window, shard_bytes):
        order = suffix_array(data)
        is_new_prefix = lcp_array(data, order) < runs.window
        candidates = np.flatnonzero(in_duplicate_group(is_new_prefix))
        is_valid = is_window_start[order[candidates]]
        windows = order[candidates][is_valid]
        is_first = is_group_start(np.cumsum(is_new_prefix[candidates])[is_valid])
        duplicate_spans = _window_spans(
            texts, doc_ids, offset + windows[in_duplicate_group(is_first)], runs.window
        )

        anchor_mask = np.zeros(len(data), bool)
        hot_mask = np.zeros(len(data), bool)
        anchor_mask[
            anchors[slice(*np.searchsorted(anchors, [offset, offset + shard_bytes]))]
            - offset
        ] = True
        starts, ends = np.clip(hot_ranges - offset, 0, len(data))
        hot_mask[concat_ranges(starts, ends - starts)] = True
        hot_mask[windows[~is_first]] = False
        anchor_run = runs.entries(
            texts,
            doc_ids,
            offset + _marked_in_suffix_order(order, anchor_mask),
            alone=False,
        )
        yield duplicate_spans, anchor_run, runs.entries(
            texts,
            doc_ids,
            offset + _marked_in_suffix_order(order, hot_mask & is_window_start),
            alone=True,
        )


def _marked_in_suffix_order(order: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the positions selected by ``mask``, in suffix order."""
    return order[mask.take(order)] if mask.any() else order[:0]


def _window_spans(
    texts: Texts, doc_ids: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Convert the byte positions of windows in ``texts`` to spans, merging consecutive positions into one span."""
    positions = np.sort(positions)
    starts, ends = spans.merge_spans(positions, positions + 1)
    rows = texts.rows_at(starts)
    return make_spans(
        doc_ids[rows],
        starts - texts.bounds[rows],
        ends - 1 + window - texts.bounds[rows],
    )


class _ShuffleBuffer:
    """Map-side buffer that merges the sorted runs from a task's shards before the shuffle."""

    def __init__(
        self, runs: SuffixRuns, anchor_partitions: range, window_partitions: range
    ) -> None:
        self._routes = [
            (RunMerger(runs), runs.anchor, anchor_partitions),
            (RunMerger(runs), runs.window, window_partitions),
        ]
        self._parts = window_partitions.stop
        self._repeats = bytearray()

    def __len__(self) -> int:
        return (
            sum(len(merger) for merger, _, _ in self._routes)
            + len(self._repeats) // SPAN_DTYPE.itemsize
        )

    def add(self, duplicate_spans: np.ndarray, *shard_runs: np.ndarray) -> None:
        self._repeats += duplicate_spans.tobytes()
        for (merger, _, _), run in zip(self._routes, shard_runs):
            self._repeats += merger.add(run)

    def sent(self) -> pa.RecordBatch:
        """Flush the buffer as ``_RUNS_SCHEMA`` rows. Known duplicate spans can pass through any partition."""
        rows = [(zlib.crc32(self._repeats) % self._parts, b"", bytes(self._repeats))]
        self._repeats.clear()
        for merger, prefix_len, partitions in self._routes:
            rows += [
                (partition, run.tobytes(), b"")
                for partition, run in _partition_run(
                    merger.drain(), prefix_len, partitions
                )
            ]
        columns = zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))
        return pa.record_batch(
            [pa.array(*column) for column in columns], ["part", "suffixes", "repeats"]
        )


def _partition_run(
    run: np.ndarray, prefix_len: int, partitions: range
) -> list[tuple[int, np.ndarray]]:
    """Hash-partition a run by the first ``prefix_len`` bytes of each suffix, preserving sort order."""
    starts = np.arange(len(run)) * run.itemsize
    destinations = occurrences.partition_ids(
        span_hashes(run.view(np.uint8), starts, starts + prefix_len), len(partitions)
    )
    order = np.argsort(destinations, kind="stable")
    run, destinations = run[order], destinations[order]
    bounds = [*np.flatnonzero(is_group_start(destinations)).tolist(), len(run)]
    return [
        (partitions[destinations[start]], run[start:end])
        for start, end in pairwise(bounds)
    ]


def _merge_runs_to_spans(
    batches: Iterator[pa.RecordBatch], runs: SuffixRuns
) -> Iterator[pa.RecordBatch]:
    """Merge one partition's ``_RUNS_SCHEMA`` rows and yield known and new duplicates as ``_SPAN_ROW_SCHEMA`` rows."""

    def to_record_batch(duplicates: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": duplicates["doc"],
                "start": duplicates["start"],
                "end": duplicates["end"],
            }
        )

    merger = RunMerger(runs)
    for batch in batches:
        duplicate_spans = [
            merger.add(run) for run in runs.unpacked(Texts.of(batch["suffixes"]))
        ]
        yield to_record_batch(
            np.frombuffer(
                b"".join(duplicate_spans + batch["repeats"].to_pylist()), SPAN_DTYPE
            )
        )
    yield to_record_batch(runs.shared_windows(merger.drain()))


def _remove_byte_spans(column: pa.Array, removed: pa.Array) -> pa.Array:
    rows, starts, ends = spans.flatten_spans(removed)
    text_starts = Texts.of(column).bounds[rows]
    return spans.remove_spans(column, rows, text_starts + starts, text_starts + ends)
