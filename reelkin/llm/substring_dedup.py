"""Remove passages duplicated from an earlier document, found by doubling the word window length at each level.

Two documents can only share a window if they share both of its halves. Each level therefore keeps the shared
windows of its length and combines their fingerprints to identify windows twice as long (following Karp, Miller
and Rosenberg, STOC 1972). The final level, which decides what to remove, instead rehashes its few candidates from
the original words, so hash collisions at earlier levels cannot cause incorrect removals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelkin.llm import occurrences, spans
from reelkin.llm.corpus import (
    blockwise_udf,
    deduplicate_by_key,
    join_by_doc_id,
    with_struct_fields,
)
from reelkin.llm.occurrences import (
    FANOUT,
    PACKET_SCHEMA,
    Occurrences,
    ShuffleRoute,
    DuplicateRule,
)
from reelkin.llm.text_arrays import (
    Texts,
    is_group_start,
    factorize,
    pair_hashes,
    concat_ranges,
    row_ranges,
    span_hashes,
    window_hashes,
)
from reelkin.scratch import IterationState, materialize, self_cleaning

WINDOWS_PER_PARTITION = 800_000

# Text bytes per first-level packet, and the estimated word size (with separator) used to size that level's partitions.
_SHUFFLE_BLOCK_BYTES = 1 << 21
_BYTES_PER_WORD = 6

# Allow one false positive per this many windows when the next level rehashes the original words.
_FALSE_POSITIVE_FACTOR = 32


@dataclass(frozen=True)
class _Level:
    """Duplicate windows of one length, partitioned by document into ``parts`` partitions."""

    length: int
    survivors: GroupedData
    parts: int


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    windows_per_part: int = WINDOWS_PER_PARTITION,
    fanout: int = FANOUT,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``removed``, the merged half-open spans of removed word positions, and ``n_words``, the original word count.
    Windows are compared on the input text, using two independent 64-bit hashes of their unnormalized words. The first
    occurrence of a passage is kept, as are repeats within one document. Whitespace in the remaining text is preserved.

    Null texts stay null, texts shorter than the window are unchanged, and long texts are searched without truncation.
    Null and duplicate ids are handled by :func:`deduplicate_by_key`. Existing ``removed`` and ``n_words`` columns are
    overwritten, and all others pass through. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_key(docs)
    removals = _find_removals(_select_texts(docs), window, windows_per_part, fanout)
    annotated = join_by_doc_id(docs, removals).withColumn(
        "removed", F.coalesce("removed", F.array().cast(spans.SPANS_SCHEMA))
    )
    return with_struct_fields(
        annotated,
        blockwise_udf(_remove_word_spans, "text string, n_words bigint")(
            "text", "removed"
        ),
    )


def without_repeated_passages(
    docs: DataFrame, window: int = 50, length_column: str | None = None
) -> DataFrame:
    """Apply :func:`remove_repeated_passages` and return only the input columns.

    Documents that lose all their words are dropped. For modified texts, ``length_column`` gets the new character count.
    """
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct(docs.drop("text")["*"]).alias("row")),
        window,
    )
    has_removals = F.size("removed") > 0
    remaining = deduped.filter(
        "NOT exists(removed, run -> run.end - run.start = n_words)"
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if length_column:
        columns[length_column] = F.when(has_removals, F.length("text")).otherwise(
            columns[length_column]
        )
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def shared_passage_lengths(
    docs: DataFrame, shortest: int = 8, windows_per_part: int = WINDOWS_PER_PARTITION
) -> DataFrame:
    """Add ``shared_words``, the longest window length of the form ``shortest * 2**k`` shared with another document.

    The length doubles until no shared windows remain. The result is 0 if a document shares no ``shortest``-word window,
    and otherwise more than half the length of its longest shared passage. Use it to choose a deduplication window.
    Edge cases are handled as in :func:`remove_repeated_passages`.
    """
    docs = deduplicate_by_key(docs)
    return join_by_doc_id(
        docs, _longest_levels(_select_texts(docs), shortest, windows_per_part)
    ).fillna({"shared_words": 0})


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text")


@self_cleaning
def _find_removals(
    docs: DataFrame, window: int, windows_per_part: int, fanout: int
) -> DataFrame:
    def merge_windows(packets: pa.Table) -> pa.Table:
        doc_ids, positions = _sort_by_position(occurrences.unpacked(packets)).values()
        is_first = is_group_start(doc_ids, positions - np.arange(len(positions)))
        return spans.build_removals(
            doc_ids[is_first],
            positions[is_first],
            positions[np.roll(is_first, -1)] + window,
        )

    for level in _iter_levels(
        docs, math.ceil(window / 2), window, windows_per_part, fanout
    ):
        if level.length == window:
            return level.survivors.applyInArrow(merge_windows, spans.REMOVALS_SCHEMA)
    return docs.sparkSession.createDataFrame([], spans.REMOVALS_SCHEMA)


@self_cleaning
def _longest_levels(docs: DataFrame, shortest: int, windows_per_part: int) -> DataFrame:
    def get_distinct_doc_ids(packets: pa.Table) -> pa.Table:
        return pa.table({"doc_id": np.unique(occurrences.unpacked(packets)["doc"])})

    shared_lengths = docs.sparkSession.createDataFrame(
        [], "doc_id bigint, shared_words bigint"
    )
    for level in _iter_levels(docs, shortest, None, windows_per_part, FANOUT):
        doc_ids = materialize(
            level.survivors.applyInArrow(get_distinct_doc_ids, "doc_id bigint")
        )
        shared_lengths = shared_lengths.union(
            doc_ids.withColumn("shared_words", F.lit(level.length))
        )
    return shared_lengths.groupBy("doc_id").agg(
        F.max("shared_words").alias("shared_words")
    )


def _iter_levels(
    docs: DataFrame,
    length: int,
    max_length: int | None,
    windows_per_part: int,
    fanout: int,
) -> Iterator[_Level]:
    """Yield each non-empty level, starting at ``length``. A level is only valid until the next one is requested.

    At ``max_length``, window halves may overlap, and only windows that occur in an earlier document are kept.
    """
    spark = docs.sparkSession
    state = IterationState()
    level = None
    num_windows = docs.agg(
        F.ceil(F.sum(F.octet_length("text")) / _BYTES_PER_WORD)
    ).first()[0]
    doc_route = ShuffleRoute.to(
        occurrences.partition_count(spark, num_windows, windows_per_part),
        occurrences.by_document,
        fanout,
    )
    while num_windows:
        next_length = min(2 * length, max_length or 2 * length)
        rule = (
            occurrences.in_earlier_document
            if length == max_length
            else occurrences.in_another_document
        )
        route = ShuffleRoute.to(
            occurrences.partition_count(spark, num_windows, windows_per_part),
            occurrences.fingerprint_partitioner(rule),
            fanout,
        )
        if level is not None:
            candidates = (
                _rehash_windows(docs, level, length, route)
                if length == max_length
                else _extend_windows(level, length, route)
            )
        else:
            hash_bytes = (
                math.ceil(math.log(num_windows * _FALSE_POSITIVE_FACTOR, 256))
                if next_length == max_length
                else 8
            )
            candidates = _fingerprint_all_windows(
                docs, length, route, 16 if length == max_length else hash_bytes
            )
        duplicates = state.advance(
            _filter_duplicate_windows(
                route.delivered(candidates),
                rule,
                doc_route,
                named=next_length != max_length,
            )
        )
        if num_windows := duplicates.agg(F.sum("size")).first()[0]:
            yield (
                level := _Level(
                    length, doc_route.delivered(duplicates), doc_route.parts
                )
            )
        if length == max_length:
            return
        length = next_length


def _fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, hash_bytes: int
) -> Occurrences:
    """Fingerprint each sliding window of ``length`` words. ``hash_bytes`` must be 16 or at most 8."""
    hashes = window_hashes(span_hashes(data, starts, ends), length)
    if hash_bytes <= 8:
        return {"name": hashes & np.uint64(2**64 - 256 ** (8 - hash_bytes))}
    return {
        "name": hashes,
        "check": window_hashes(span_hashes(data, starts, ends, seed=1), length),
    }


def _fingerprint_all_windows(
    docs: DataFrame, length: int, route: ShuffleRoute, hash_bytes: int
) -> DataFrame:
    def extract_windows(block: pa.RecordBatch) -> Occurrences:
        texts = Texts.of(block["text"])
        words = texts.words()
        window_starts, counts = words.windows(length)
        locations = {
            "doc": np.repeat(block["doc_id"].to_numpy(), counts),
            "place": concat_ranges(0, counts).astype(np.int32),
        }
        fingerprints = _fingerprints(
            texts.data, words.starts, words.ends, length, hash_bytes
        )
        return occurrences.select_rows(fingerprints, window_starts) | locations

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_ranges(batch["text"], _SHUFFLE_BLOCK_BYTES):
                yield route.sent(extract_windows(batch[rows]))

    return docs.mapInArrow(emit_packets, PACKET_SCHEMA)


def _filter_duplicate_windows(
    candidates: GroupedData, rule: DuplicateRule, doc_route: ShuffleRoute, named: bool
) -> DataFrame:
    """Keep the candidates that are duplicates under ``rule`` and pack them for a shuffle by document."""
    fields = ["name", "doc", "place"] if named else ["doc", "place"]

    def find_duplicates(packets: pa.Table) -> pa.Table:
        duplicates = occurrences.find_duplicate_occurrences(packets, rule)
        return pa.table(doc_route.sent({field: duplicates[field] for field in fields}))

    return candidates.applyInArrow(find_duplicates, PACKET_SCHEMA)


def _sort_by_position(windows: Occurrences) -> Occurrences:
    codes, doc_ids = factorize(windows["doc"])
    ranks = np.argsort(np.argsort(doc_ids))
    keys = ranks[codes] << 32 | windows["place"]
    if "name" in windows:
        return occurrences.select_rows(windows, np.argsort(keys))
    keys.sort()
    return {"doc": np.sort(doc_ids)[keys >> 32], "place": keys.astype(np.int32)}


def _extendable_rows(windows: Occurrences, shift: int) -> np.ndarray:
    """Return the indices of rows whose next ``shift`` windows are all present. The input must be in text order."""
    doc_ids = windows["doc"]
    positions = windows["place"]
    return np.flatnonzero(
        (doc_ids[shift:] == doc_ids[:-shift])
        & (positions[shift:] - positions[:-shift] == shift)
    )


def _extend_windows(level: _Level, length: int, route: ShuffleRoute) -> DataFrame:
    """Build the ``length``-word windows whose subwindows are all in ``level``, combining the hashes of their halves."""
    shift = length - level.length

    def extend(packets: pa.Table) -> pa.Table:
        windows = _sort_by_position(occurrences.unpacked(packets))
        extended = occurrences.select_rows(
            windows, rows := _extendable_rows(windows, shift)
        )
        return pa.table(
            route.sent(
                extended
                | {"name": pair_hashes(extended["name"], windows["name"][rows + shift])}
            )
        )

    return level.survivors.applyInArrow(extend, PACKET_SCHEMA)


def _rehash_windows(
    docs: DataFrame, level: _Level, length: int, route: ShuffleRoute
) -> DataFrame:
    """Build the same windows as :func:`_extend_windows`, with full fingerprints computed from the original words."""
    shift = length - level.length

    def extend(partition_docs: pa.Table, packets: pa.Table) -> pa.Table:
        if not packets.num_rows:
            return packets
        windows = _sort_by_position(occurrences.unpacked(packets))
        extended = occurrences.select_rows(windows, _extendable_rows(windows, shift))
        is_doc_start = is_group_start(extended["doc"])
        texts = Texts.of(
            partition_docs["text"]
            .take(pc.index_in(extended["doc"][is_doc_start], partition_docs["doc_id"]))
            .combine_chunks()
        )
        words = texts.words()
        window_starts = words.bounds[np.cumsum(is_doc_start) - 1] + extended["place"]
        starts, ends = spans.merge_spans(window_starts, window_starts + length)
        word_indices = concat_ranges(starts, ends - starts)
        fingerprints = _fingerprints(
            texts.data, words.starts[word_indices], words.ends[word_indices], length, 16
        )
        return pa.table(
            route.sent(
                occurrences.select_rows(
                    fingerprints, np.searchsorted(word_indices, window_starts)
                )
                | extended
            )
        )

    return (
        occurrences.group_documents_by_partition(docs, level.parts)
        .cogroup(level.survivors)
        .applyInArrow(extend, PACKET_SCHEMA)
    )


def _remove_word_spans(column: pa.Array, removed: pa.Array) -> pa.Array:
    """Remove each span of words along with its trailing whitespace."""
    texts = Texts.of(column)
    words = texts.words()
    rows, starts, ends = spans.flatten_spans(removed)
    word_starts = np.append(words.starts, len(texts.data))
    byte_starts = word_starts[words.bounds[rows] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[rows] + ends], texts.bounds[rows + 1]
    )
    remaining_text = spans.remove_spans(column, rows, byte_starts, byte_ends).view(
        pa.string()
    )
    return pa.StructArray.from_arrays(
        [remaining_text, pa.array(words.counts)], ["text", "n_words"]
    )
