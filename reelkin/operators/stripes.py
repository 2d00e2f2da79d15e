"""Aggregate over the pairs within each group without shuffling the pairs.

Most pairs occur once, so partial aggregation barely reduces them. Instead, members are hash-partitioned into
*stripes*, and a pair is assigned to the lower of its members' stripes. Each tile sends each stripe one *run*: its
entries in that stripe (the *anchors*), followed by their partners in higher stripes. Runs are shuffled as compressed
chunks. All occurrences of a pair are then generated in one task, a few anchors at a time, so filtered-out pairs are
never written to disk. A group is replicated to every stripe it touches, so the stripe count is only as high as the
core count and per-task memory require.

A hot member (one that appears in very many groups) would skew its stripe, so it is only ever a partner. Pairs of two
hot members are few and recur often, so they go through a regular aggregation, as do inputs with few pairs overall.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, LongType

from reelkin.functions.arrays import (
    compress_arrays,
    decompress_arrays,
    extend_in_place,
    run_starts,
    concat_ranges,
    unique_with_inverse,
    sort_keys,
)
from reelkin.functions.terms import Condition, LazyFields, Term, Values
from reelkin.operators.blocks import apply_in_blocks, split_by
from reelkin.operators.tiling import ACTIVE, GroupedEntries
from reelkin.session import prepare_workers

# Inputs with at most this many pairs use a regular shuffle aggregation.
PLAIN_PAIRS = 1_000_000

# Approximate number of entries packed per task, and the memory budget for the entries a task receives.
PACKED_ENTRIES = 500_000
STRIPE_BYTES = 512 << 20

# Bytes per received entry, excluding values. Equal values are stored once; their count is estimated from this many rows.
_ENTRY_BYTES, _VALUE_DRAWS = 20, 20_000

PAIRS_PER_BATCH = 1 << 17

# Share of a stripe's anchors above which a member is hot, and the expected sample count of a member at that threshold.
_HOT_SHARE, _HOT_DRAWS = 1 / 8, 100

# An entry's kind is tier + 3 * side, where side is 0 (low block), 1 (high block) or 2 (single-block tile).
_SIDE, _TIER = np.divmod(np.arange(9), 3)
_PAIRABLE_KINDS = (_TIER[:, None] + _TIER >= ACTIVE) & (
    (_SIDE[:, None] != _SIDE) | (_SIDE == 2)
)
_KIND = "tier + 3 * if(low_block = high_block, 2, int(NOT is_low))"

_PAIR_COLUMNS = ["member_a", "member_b"]

_PRIME = (1 << 31) - 1

# A ``mapInArrow`` function and its output schema, applied to aggregated pairs within the task that generates them.
Finalizer = tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str]


def aggregate_pairs(
    entries: GroupedEntries,
    member_col: str,
    terms: Mapping[str, Term],
    within: Sequence[str] = (),
    wanted: Condition | None = None,
    finish: Finalizer | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Sum ``terms`` over ``entries.pairs(member_col)``, grouped by ``within``, ``member_a`` and ``member_b``.

    ``wanted`` filters on the sums. ``among`` restricts the result to the candidate (``member_a``, ``member_b``)
    pairs it lists, which are also shuffled to their stripes.
    """
    a = LazyFields(F.col("a").getField)
    b = LazyFields(F.col("b").getField)
    sum_exprs = [F.sum(F.lit(term(a, b))).alias(name) for name, term in terms.items()]
    group_cols = [
        *within,
        F.expr(f"a.{member_col} AS member_a"),
        F.expr(f"b.{member_col} AS member_b"),
    ]

    def aggregate_with_shuffle(subset: GroupedEntries) -> DataFrame:
        sums_df = subset.pairs(member_col).groupBy(*group_cols).agg(*sum_exprs)
        sums_df = (
            sums_df
            if among is None
            else sums_df.join(among, _PAIR_COLUMNS, "left_semi").select(
                *sums_df.columns
            )
        )
        return sums_df.filter(wanted(LazyFields(F.col))) if wanted else sums_df

    fields = sorted({*a, *b})
    types = {field.name: field.dataType for field in entries.small.schema}
    all_numeric = all(
        isinstance(types[name], IntegralType | DoubleType) for name in fields
    )
    if entries.pair_count <= PLAIN_PAIRS or not (
        all_numeric and isinstance(types[member_col], IntegralType)
    ):
        return (
            aggregate_with_shuffle(entries).mapInArrow(*finish)
            if finish
            else aggregate_with_shuffle(entries)
        )

    prepare_workers(entries.small.sparkSession)
    num_stripes = _estimate_stripe_count(entries, fields)
    hot = _find_hot_members(entries, member_col, num_stripes)
    hot_pair_sums = aggregate_with_shuffle(
        entries.each(lambda df: df.filter(F.col(member_col).isin(hot)))
    )
    dtypes = {
        name: np.float64 if types[name] == DoubleType() else np.int64 for name in fields
    }
    schema = _cast_ids(hot_pair_sums, LongType()).schema.toNullable()
    has_candidates = among is not None

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entry_chunks, pair_chunks = defaultdict(list), []
        for batch in batches:
            for *key, sizes, packed in zip(*batch.columns):
                (
                    pair_chunks
                    if len(sizes) == len(_PAIR_COLUMNS)
                    else entry_chunks[tuple(key)]
                ).append((sizes.as_py(), packed.as_py()))
        if has_candidates and not pair_chunks:
            return
        candidates = (
            np.hstack([decompress_arrays(*chunk) for chunk in pair_chunks])
            if has_candidates
            else None
        )
        for key, chunks in entry_chunks.items():
            decompressed = (
                decompress_arrays(*chunks.pop()) for _ in range(len(chunks))
            )
            results = _aggregate_stripe(decompressed, dtypes, terms, wanted, candidates)
            for columns in (
                results
                if wanted or finish or has_candidates
                else map(_cluster_by_sums, results)
            ):
                key_columns = (pa.repeat(value, len(columns[0])) for value in key)
                yield pa.record_batch([*key_columns, *columns], schema.names)

    chunks_df = _pack_entry_chunks(
        entries, member_col, dtypes, within, num_stripes, hot
    )
    if has_candidates:
        pair_chunks_df = _pack_pair_chunks(
            _cast_ids(among, types[member_col]), num_stripes, hot
        )
        chunks_df = chunks_df.unionByName(pair_chunks_df, allowMissingColumns=True)
    chunks_df = chunks_df.repartitionById(num_stripes, "stripe")
    if finish:
        finalized_df = chunks_df.drop("stripe").mapInArrow(
            lambda batches: finish[0](aggregate_partition(batches)), finish[1]
        )
        return finalized_df.union(hot_pair_sums.mapInArrow(*finish))
    return _cast_ids(
        chunks_df.drop("stripe").mapInArrow(aggregate_partition, schema),
        types[member_col],
    ).union(hot_pair_sums)


def hash_fraction(member_id: Values) -> Values:
    """Hash a 64-bit member id to [0, 1) for stripe assignment, with identical results in Spark and NumPy."""
    remainder = (
        F.pmod(member_id.cast("bigint"), F.lit(_PRIME))
        if isinstance(member_id, Column)
        else member_id % _PRIME
    )
    mixed = (remainder * 1_327_217_885 + 1) % _PRIME
    return (mixed * mixed + remainder) % _PRIME / _PRIME


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return integer hashes that sort in the same order as :func:`hash_fraction`."""
    return (
        (hash_fraction(ids.astype(np.int64, copy=False)) * _PRIME)
        .round()
        .astype(np.int64)
    )


def _min_task_count(entries: GroupedEntries) -> int:
    """Return two tasks per core, so a heavy low stripe (more partners per anchor) is balanced by a light high one."""
    return 2 * entries.small.sparkSession.sparkContext.defaultParallelism


def _estimate_stripe_count(entries: GroupedEntries, fields: list[str]) -> int:
    def count_required_stripes(distinct_ratio: float) -> int:
        num_stripes = _min_task_count(entries)
        entry_bytes = _ENTRY_BYTES + 16 * len(fields) * distinct_ratio
        while entries.copies(num_stripes) * entry_bytes > STRIPE_BYTES * num_stripes:
            num_stripes = math.ceil(1.1 * num_stripes)
        return num_stripes

    if count_required_stripes(1) == count_required_stripes(0):
        return count_required_stripes(0)
    sample_size = min(_VALUE_DRAWS, entries.entry_count)
    return count_required_stripes(
        _select_all_entries(entries, fields)
        .sample(sample_size / entries.entry_count, seed=0)
        .distinct()
        .count()
        / sample_size
    )


def _select_all_entries(entries: GroupedEntries, columns: list[str]) -> DataFrame:
    small_df = entries.small.select(*columns)
    return (
        small_df
        if entries.large is None
        else small_df.union(entries.large.select(*columns))
    )


def _assign_stripe(member_id: Values, num_stripes: int, hot: list[int]) -> Values:
    """Return each member's stripe id. Hot members get ``num_stripes``, which sorts after every real stripe."""
    if isinstance(member_id, Column):
        return F.when(member_id.isin(hot), num_stripes).otherwise(
            (num_stripes * hash_fraction(member_id)).cast("int")
        )
    return np.where(
        np.isin(member_id, hot),
        num_stripes,
        (num_stripes * hash_fraction(member_id)).astype(np.int64),
    )


def _cast_ids(pairs: DataFrame, id_type: IntegralType) -> DataFrame:
    return pairs.withColumns(
        {name: F.col(name).cast(id_type) for name in _PAIR_COLUMNS}
    )


def _find_hot_members(
    entries: GroupedEntries, member_col: str, num_stripes: int
) -> list[int]:
    """Detect hot members from a sample. An estimate is enough, as it only affects where a pair is generated."""
    threshold = _HOT_SHARE * entries.entry_count / num_stripes
    fraction = min(_HOT_DRAWS / threshold, 1.0)
    counts = (
        _select_all_entries(entries, [member_col])
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(member_col)
        .count()
    )
    return [
        row[0] for row in counts.filter(F.col("count") > fraction * threshold).collect()
    ]


def _pack_entry_chunks(
    entries: GroupedEntries,
    member_col: str,
    dtypes: Mapping[str, type],
    within: Sequence[str],
    num_stripes: int,
    hot: list[int],
) -> DataFrame:
    """Compress the runs from each batch of tiles into one ``packed`` chunk per ``stripe`` and ``within`` key."""
    tile_cols = [*entries.group, "low_block", "high_block"]
    num_tasks = max(_min_task_count(entries), entries.entry_count // PACKED_ENTRIES)
    tiled_df = entries.placed().filter(F.col(member_col).isNotNull())
    tiled_df = tiled_df.select(
        *tile_cols, member_col, *dtypes, F.expr(_KIND).alias("kind")
    )
    schema = tiled_df.selectExpr(
        *within, "0 AS stripe", "array(0L) AS sizes", "binary('') AS packed"
    ).schema.toNullable()

    def pack(table: pa.Table) -> pa.Table:
        ids, kinds = (
            table[name].to_numpy().astype(np.int64) for name in (member_col, "kind")
        )
        values = [
            table[name].to_numpy().astype(dtype).view(np.int64)
            for name, dtype in dtypes.items()
        ]
        tile_ids = _factorize_rows([table[name] for name in tile_cols])
        runs = _runs(
            tile_ids,
            _assign_stripe(ids, num_stripes, hot),
            ids,
            [kinds, *values],
            num_stripes,
        )
        chunks = [
            (stripe_id, list(map(len, arrays)), compress_arrays(arrays))
            for stripe_id, arrays in runs
        ]
        arrow_types = [pa.int32(), pa.list_(pa.int64()), pa.binary()]
        columns = [
            pa.array([chunk[i] for chunk in chunks], arrow_type)
            for i, arrow_type in enumerate(arrow_types)
        ]
        return pa.table(
            [*(pa.repeat(table[name][0], len(chunks)) for name in within), *columns],
            schema.names,
        )

    def pack_by_key(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pack(part)
            for _, part in split_by(
                table, _factorize_rows([table[name] for name in within])
            )
        )

    return apply_in_blocks(
        tiled_df, tile_cols, num_tasks, pack_by_key if within else pack, schema
    )


def _pack_pair_chunks(pairs: DataFrame, num_stripes: int, hot: list[int]) -> DataFrame:
    """Compress ``pairs`` into chunks by ``stripe``. Each has exactly two arrays: ``member_a`` and ``member_b``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stripe_ids, *pair_ids = (column.to_numpy() for column in batch.columns)
            for start, end in pairwise([*run_starts(stripe_ids), len(stripe_ids)]):
                sizes = [end - start] * len(pair_ids)
                packed = compress_arrays([ids[start:end] for ids in pair_ids])
                yield pa.record_batch(
                    {
                        "stripe": stripe_ids[start : start + 1],
                        "sizes": [sizes],
                        "packed": [packed],
                    }
                )

    stripe_id = F.least(
        *(_assign_stripe(F.col(name), num_stripes, hot) for name in _PAIR_COLUMNS)
    )
    striped_df = pairs.select(stripe_id.alias("stripe"), *_PAIR_COLUMNS).filter(
        F.col("stripe") < num_stripes
    )
    return striped_df.sortWithinPartitions("stripe").mapInArrow(
        pack, "stripe int, sizes array<bigint>, packed binary"
    )


def _runs(
    tile_ids: np.ndarray,
    stripe_ids: np.ndarray,
    ids: np.ndarray,
    values: list[np.ndarray],
    num_stripes: int,
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each stripe id with the arrays that encode its runs.

    The arrays hold each run's length and anchor count, each entry's id and dictionary code, and the
    dictionary of ``values``, whose first column is the kind.
    """
    order = np.lexsort(
        (
            ids,
            tile_ids << 32 | np.where(stripe_ids < num_stripes, _hash_ids(ids), _PRIME),
        )
    )
    tile_ids, stripe_ids, ids, codes = (
        column[order] for column in (tile_ids, stripe_ids, ids, _factorize_rows(values))
    )
    row_by_code = np.empty(codes.max() + 1, np.int64)
    row_by_code[codes] = order
    kinds = values[0][order]
    starts = run_starts(tile_ids * (num_stripes + 1) + stripe_ids)
    anchor_counts = np.diff(starts, append=len(ids))
    lengths = np.searchsorted(tile_ids, tile_ids[starts], "right") - starts
    pairable_bitmasks = np.bitwise_or.reduceat(
        (_PAIRABLE_KINDS @ (1 << np.arange(len(_PAIRABLE_KINDS))))[kinds], starts
    )
    valid_runs = np.flatnonzero((stripe_ids[starts] < num_stripes) & (lengths > 1))
    valid_runs = valid_runs[np.argsort(stripe_ids[starts[valid_runs]], kind="stable")]
    for runs in np.split(valid_runs, run_starts(stripe_ids[starts[valid_runs]]))[1:]:
        stripe_id = int(stripe_ids[starts[runs[0]]])
        sizes = lengths[runs]
        rows = concat_ranges(starts[runs], sizes)
        keep_mask = (np.repeat(pairable_bitmasks[runs], sizes) >> kinds[rows] & 1) | (
            stripe_ids[rows] == stripe_id
        )
        rows = rows[keep_mask > 0]
        sizes = np.add.reduceat(keep_mask, sizes.cumsum() - sizes)
        encoded = pa.array(codes[rows]).dictionary_encode()
        dictionary = (
            column[row_by_code[encoded.dictionary.to_numpy()]] for column in values
        )
        yield stripe_id, [
            sizes,
            anchor_counts[runs],
            ids[rows],
            encoded.indices.to_numpy(),
            *dictionary,
        ]


def _aggregate_stripe(
    chunks: Iterable[list[np.ndarray]],
    dtypes: Mapping[str, type],
    terms: Mapping[str, Term],
    wanted: Condition | None,
    candidates: np.ndarray | None,
) -> Iterator[list[np.ndarray]]:
    """Yield batches of ids and sums for a stripe's pairs that satisfy ``wanted``, limited to ``candidates`` if given."""
    (anchors, anchor_codes, starts, counts, partners, partner_codes), values = (
        _concat_chunks(chunks)
    )
    values = {
        name: np.asarray(column, np.int64).view(dtype)
        for (name, dtype), column in zip(dtypes.items(), values)
    }
    if candidates is not None:
        # Include both orderings, since either member may be the anchor.
        candidates = np.hstack([candidates, candidates[::-1]])
        order, candidate_hashes = sort_keys(_hash_ids(candidates[0]))
        candidates = candidates[:, order]

    def sum_terms(x: np.ndarray, y: np.ndarray, pair_starts: np.ndarray) -> LazyFields:
        is_ordered = np.repeat(
            anchors[x[pair_starts]] < partners[y[pair_starts]],
            np.diff(pair_starts, append=len(x)),
        )
        codes = anchor_codes[x], partner_codes[y]
        a_codes, b_codes = (
            np.where(is_ordered, *choices).astype(np.intp)
            for choices in (codes, codes[::-1])
        )
        a = LazyFields(lambda name: values[name][a_codes])
        b = LazyFields(lambda name: values[name][b_codes])
        return LazyFields(
            lambda name: np.add.reduceat(
                np.broadcast_to(terms[name](a, b), len(x)), pair_starts
            )
        )

    for batch in _batch_anchors(anchors, counts):
        sizes = counts[batch]
        x, y = np.repeat(batch, sizes), concat_ranges(starts[batch], sizes)
        order, keys = sort_keys(
            _pair_keys(
                np.repeat(unique_with_inverse(anchors[batch])[1], sizes), partners[y]
            )
        )
        x, y, pair_starts = x[order], y[order], run_starts(keys)
        if candidates is not None:
            start, end = np.searchsorted(
                candidate_hashes, _hash_ids(anchors[batch[[0, -1]]]) + [0, 1]
            )
            pair_ids = np.hstack(
                [
                    [anchors[x[pair_starts]], partners[y[pair_starts]]],
                    candidates[:, start:end],
                ]
            )
            batch_keys, candidate_keys = map(
                pa.array,
                np.split(
                    _pair_keys(unique_with_inverse(pair_ids[0])[1], pair_ids[1]),
                    [len(pair_starts)],
                ),
            )
            x, y, pair_starts = _filter_co_occurrences(
                pc.is_in(batch_keys, candidate_keys).to_numpy(zero_copy_only=False),
                x,
                y,
                pair_starts,
            )
        with np.errstate(all="ignore"):
            if wanted:
                x, y, pair_starts = _filter_co_occurrences(
                    wanted(sum_terms(x, y, pair_starts)), x, y, pair_starts
                )
            sums, pair_ids = sum_terms(x, y, pair_starts), (
                anchors[x[pair_starts]].astype(np.int64),
                partners[y[pair_starts]],
            )
            columns = [
                np.minimum(*pair_ids),
                np.maximum(*pair_ids),
                *(sums[name] for name in terms),
            ]
        if len(pair_starts):
            yield columns


def _cluster_by_sums(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Cluster rows by their sums for better compression. Most unfiltered pairs occur once and share a few sums."""
    order, _ = sort_keys(_factorize_rows(columns[len(_PAIR_COLUMNS) :]))
    return [column[order] for column in columns]


def _pair_keys(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of a small integer code and an arbitrary id as a unique non-negative key."""
    min_id, max_id = int(ids.min()), int(ids.max())
    offsets = ids - min_id if max_id - min_id < _PRIME else unique_with_inverse(ids)[1]
    return codes * (int(offsets.max()) + 1) + offsets


def _filter_co_occurrences(
    pair_mask: np.ndarray, x: np.ndarray, y: np.ndarray, pair_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the co-occurrences of the pairs selected by ``pair_mask``, and each pair's new start offset."""
    counts = np.diff(pair_starts, append=len(x))[pair_mask]
    rows = concat_ranges(pair_starts[pair_mask], counts)
    return x[rows], y[rows], counts.cumsum() - counts


def _batch_anchors(anchors: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split anchor indices, in hash order, into batches sized by partner ``counts``. No member spans two batches."""
    if not len(anchors):
        return []
    order, hashes = sort_keys(_hash_ids(anchors))
    counts, starts = counts[order], run_starts(hashes)
    return np.split(
        order, starts[run_starts((counts.cumsum() - counts)[starts] // PAIRS_PER_BATCH)]
    )[1:]


def _concat_chunks(
    chunks: Iterable[list[np.ndarray]],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Concatenate chunks into entry columns and a value dictionary, offsetting the codes to keep them unique.

    Each anchor has an id, a dictionary code, and the start offset and count of its partners. Each partner has
    an id and a dictionary code.
    """
    entry_columns = {}
    dictionary = {}
    code_offset = 0
    partner_offset = 0
    for lengths, anchor_counts, ids, codes, kinds, *values in chunks:
        for anchors, starts, counts, partners in _iter_partner_ranges(
            lengths, anchor_counts, kinds[codes]
        ):
            anchor_columns = (
                ids[anchors],
                codes[anchors] + code_offset,
                starts + partner_offset,
                counts,
            )
            for i, column in enumerate(
                [*anchor_columns, ids[partners], codes[partners] + code_offset]
            ):
                entry_columns[i] = extend_in_place(entry_columns.get(i), column)
            partner_offset += len(partners)
        for i, column in enumerate(values):
            dictionary[i] = extend_in_place(dictionary.get(i), column)
        code_offset += len(kinds)
    return list(entry_columns.values()), list(dictionary.values())


def _iter_partner_ranges(
    lengths: np.ndarray, anchor_counts: np.ndarray, kinds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor indices, range starts, range lengths and partner indices for each kind.

    An anchor's range covers the partners that follow it in its run.
    """
    ends = lengths.cumsum()
    anchors = concat_ranges(ends - lengths, anchor_counts)
    run_ids = np.repeat(np.arange(len(ends)), anchor_counts)
    for kind in np.flatnonzero(np.bincount(kinds[anchors])):
        kind_mask = kinds[anchors] == kind
        is_partner = _PAIRABLE_KINDS[kind][kinds] & np.repeat(
            np.bincount(run_ids[kind_mask], minlength=len(ends)) > 0, lengths
        )
        cumulative_partners = is_partner.cumsum()
        starts = cumulative_partners[anchors[kind_mask]]
        counts = cumulative_partners[ends[run_ids[kind_mask]] - 1] - starts
        yield *(
            column[counts > 0] for column in (anchors[kind_mask], starts, counts)
        ), np.flatnonzero(is_partner)


def _factorize_rows(columns: list[pa.ChunkedArray | np.ndarray]) -> np.ndarray:
    """Assign a 0-based integer code to each distinct row of ``columns``."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = (
            pa.table([column], ["values"])[0]
            .combine_chunks()
            .dictionary_encode("encode")
        )
        combined = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes
