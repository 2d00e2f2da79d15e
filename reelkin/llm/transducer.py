"""Store a vocabulary as minimal acyclic finite-state transducers (FSTs) that map each term to its sorted ordinal.

Terms share both prefixes and suffixes (Daciuk, Mihov, Watson and Watson, Computational Linguistics 2000).
Each arc outputs the number of terms skipped by following it, so the outputs along a term's path sum to its
ordinal (Lucchesi and Kowaltowski, 1993). Because the vocabulary grows with the corpus, it is range-partitioned
into shards of bounded size, and each shard's transducer is built by a single task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.text_arrays import (
    Texts,
    uint64_windows,
    leading_bytes,
    offsets,
    concat_ranges,
)
from reelkin.operators.skew import with_global_row_number
from reelkin.scratch import materialize

# Target total size, in bytes, of the terms in one transducer.
SHARD_BYTES = 1 << 19

_ARRAY_DTYPES = {
    "labels": np.uint64,
    "first_arcs": np.int32,
    "targets": np.int32,
    "outputs": np.int32,
    "final": np.bool_,
}
_SHARD_SCHEMA = (
    "first_ordinal bigint, first_term string, last_term string, bytes bigint, "
    + ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
)
_BIT_OF_BYTE = np.uint64(1) << np.arange(256, dtype=np.uint64) % np.uint64(64)


@dataclass(frozen=True)
class Transducer:
    """An FST with states and arcs stored in flat arrays. The last state is the start state.

    Each state has a bitmap of four 64-bit words in ``labels``, with a bit set for each outgoing arc's byte. A word's
    arcs are stored in order from its ``first_arcs`` offset, so a popcount of the lower bits locates a byte's arc.
    """

    labels: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray
    first_ordinal: int = 0

    @classmethod
    def of_sorted(cls, terms: Iterable[bytes]) -> Transducer:
        """Build the minimal transducer for one or more distinct, non-empty terms in ascending order."""
        states = _minimal_states(terms)
        term_counts = []
        arcs = []
        for state, (is_final, *outgoing_arcs) in enumerate(states):
            term_count = int(is_final)
            for byte, target in outgoing_arcs:
                arcs.append((state, byte, target, term_count))
                term_count += term_counts[target]
            term_counts.append(term_count)
        sources, arc_bytes, targets, outputs = np.array(arcs, np.int32).T.copy()
        word_indices = 4 * sources + arc_bytes // 64
        labels = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(labels, word_indices, _BIT_OF_BYTE[arc_bytes])
        first_arcs = offsets(np.bitwise_count(labels))[:-1].astype(np.int32)
        return cls(
            labels,
            first_arcs,
            targets,
            outputs,
            np.array([state[0] for state in states]),
        )

    @classmethod
    def of_shard(cls, row: dict) -> Transducer:
        """Deserialize a transducer from a row of :attr:`Vocabulary.shards`."""
        return cls(
            *(np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()),
            row["first_ordinal"],
        )

    def ordinals(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Look up each non-empty span's ordinal, or -1 if absent. Vectorized across spans, one byte per iteration."""
        result, spans, cursors = (
            np.full(len(starts), -1),
            np.arange(len(starts)),
            starts,
        )
        states, sums = np.full(len(starts), len(self.final) - 1, np.int32), np.zeros(
            len(starts), np.int32
        )
        while len(spans):
            input_bytes = data.take(cursors)
            word_indices = 4 * states + (input_bytes >> 6)
            bits = _BIT_OF_BYTE.take(input_bytes)
            labels = self.labels.take(word_indices)
            arcs = self.first_arcs.take(word_indices) + np.bitwise_count(
                labels & (bits - np.uint64(1))
            )
            states, sums = self.targets.take(
                arcs, mode="clip"
            ), sums + self.outputs.take(arcs, mode="clip")
            has_arc = labels & bits != 0
            at_end = cursors + 1 == ends
            accepted = np.flatnonzero(has_arc & at_end & self.final.take(states))
            result[spans[accepted]] = sums[accepted] + np.int64(self.first_ordinal)
            active = np.flatnonzero(has_arc & ~at_end)
            spans, cursors, ends, states, sums = (
                arr.take(active) for arr in (spans, cursors + 1, ends, states, sums)
            )
        return result


@dataclass(frozen=True)
class ShardIndex:
    """A sorted index of each shard's first ordinal and the 8-byte prefixes of its first and last terms."""

    first_ordinals: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def visits(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each span index with the first ordinals of its candidate shards. Nearly all spans have at most one."""
        keys = _sort_keys(data, starts, ends)
        first_shards = np.searchsorted(self.highest, keys)
        counts = np.searchsorted(self.lowest, keys, "right") - first_shards
        return (
            np.repeat(np.arange(len(keys)), counts),
            self.first_ordinals[concat_ranges(first_shards, counts)],
        )


@dataclass(frozen=True)
class Vocabulary:
    """Materialized tables of each ``term`` with its zero-based ``ordinal`` and of FST shards, plus total shard size."""

    terms: DataFrame
    shards: DataFrame
    directory: ShardIndex
    nbytes: int


def build_vocabulary(terms: DataFrame, shard_bytes: int = SHARD_BYTES) -> Vocabulary:
    """Assign ordinals to the distinct, non-empty values of ``term`` in UTF-8 order, and build their transducers."""
    term_sizes = (
        terms.filter("term <> ''")
        .selectExpr("term", "octet_length(term) AS bytes")
        .distinct()
    )
    ranked = with_global_row_number(materialize(term_sizes), ["term"], weight="bytes")
    ranked = ranked.selectExpr("term", f"(position - bytes) DIV {shard_bytes} AS shard")
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranked.groupBy("shard").count()
    shard_offsets = counts.select(
        "shard",
        F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias("first_ordinal"),
    )
    ordinal_expr = "first_ordinal + row_number() OVER (PARTITION BY shard ORDER BY term) - 1 AS ordinal"
    ranked = materialize(
        ranked.join(shard_offsets, "shard").selectExpr(
            "term", ordinal_expr, "first_ordinal"
        )
    )
    shards = materialize(
        ranked.groupBy("first_ordinal").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )

    prefix_exprs = (
        f"substr(binary({name}), 1, 8) AS {name}"
        for name in ("first_term", "last_term")
    )
    metadata = (
        shards.selectExpr("first_ordinal", "bytes", *prefix_exprs)
        .toArrow()
        .sort_by("first_ordinal")
    )
    prefixes = (
        Texts.of(metadata[name].combine_chunks())
        for name in ("first_term", "last_term")
    )
    keys = (
        _sort_keys(prefix.data, prefix.bounds[:-1], prefix.bounds[1:])
        for prefix in prefixes
    )
    shard_index = ShardIndex(metadata["first_ordinal"].to_numpy(), *keys)
    return Vocabulary(
        ranked.select("term", "ordinal"),
        shards,
        shard_index,
        int(metadata["bytes"].to_numpy().sum()),
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("ordinal")
    transducer = Transducer.of_sorted(rows["term"].cast(pa.binary()).to_pylist())
    arrays = {name: [getattr(transducer, name).tobytes()] for name in _ARRAY_DTYPES}
    header = {
        "first_ordinal": rows["ordinal"][:1],
        "first_term": rows["term"][:1],
        "last_term": rows["term"][-1:],
    }
    return pa.table(
        header
        | {"bytes": [sum(len(content) for (content,) in arrays.values())]}
        | arrays
    )


def _sort_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return leading_bytes(uint64_windows(data), starts, ends - starts).byteswap()


def _minimal_states(terms: Iterable[bytes]) -> list[tuple]:
    """Return minimized states as ``(is_final, *arcs)``, with arcs as ``(byte, target)``. Targets precede their sources.

    Only the previous term's path is mutable. States past the point where the next term diverges can gain no more
    arcs, so each is replaced by an equivalent registered state, or is registered if none exists.
    """
    registry: dict[tuple, int] = {}
    path, prev_term = [[False]], b""
    for term in chain(terms, [b""]):
        prefix_len = len(commonprefix([prev_term, term]))
        for byte in reversed(prev_term[prefix_len:]):
            target = registry.setdefault(tuple(path.pop()), len(registry))
            path[-1].append((byte, target))
        path += [[depth == len(term) - 1] for depth in range(prefix_len, len(term))]
        prev_term = term
    return [*registry, tuple(path[0])]
