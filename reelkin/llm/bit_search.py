"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index of binary codes.

1. Each query probes its closest cells. The probe count is calibrated against the exact neighbours of sample queries.
2. Nearby cells are grouped into shards of bounded size. Each shard's codes are shuffled once, without their vectors,
   and the queries that probe the shard are streamed against them.
3. Full vectors are fetched only to rerank the top estimates, then any candidates whose upper bound reaches the k-th
   best exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.bit_codes import Codes, Quantizer, l2_normalize
from reelkin.llm.corpus import deduplicate_by_key
from reelkin.llm.text_arrays import Texts, is_group_start, offsets, concat_ranges
from reelkin.operators.skew import prepare_for_skew_join, top_k
from reelkin.scratch import materialize, self_cleaning
from reelkin.session import get_task_count

# Maximum number of vector components in the sample used to train the cells. Rows are sampled by hash of id.
TRAINING_COMPONENTS = 1 << 22

_CODES_SCHEMA = (
    "vec_id bigint, cell int, bits binary, scale double, slack double, shift double"
)
_VALUES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-12
_LOWER_BOUND_FACTOR = math.sqrt(2) - 1

# Each extra shard may need a copy of every query, so limit how far a small index is split to use idle tasks.
_SMALLEST_SHARD, _MOST_SMALL_SHARDS = 8192, 16


@dataclass(frozen=True)
class ProbeConfig:
    """Settings that control how much of the index each query scans.

    A query probes enough cells to reach the target ``recall`` on a sample of ``trial_queries`` queries, and to cover
    ``min_codes`` codes on average, since scanning fewer saves nothing. Error bounds are ``confidence`` standard
    errors wide, and each task holds at most about ``shard_bytes`` of codes.
    """

    recall: float = 0.97
    trial_queries: int = 200
    min_codes: int = 4096
    confidence: float = 2.5
    shard_bytes: int = 1 << 25


@dataclass(frozen=True)
class BitIndex:
    """Materialized distinct ``vectors``, their ``codes``, and ``copies``, mapping duplicates to their smallest id."""

    vectors: DataFrame
    codes: DataFrame
    copies: DataFrame
    quantizer: Quantizer
    cell_sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    min_bits: int = 512,
    seed: int = 0,
    training_components: int = TRAINING_COMPONENTS,
) -> BitIndex:
    """Index the ``embedding`` of every ``vec_id``. Codes use one bit per dimension and at least ``min_bits`` bits.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are dropped. Shorter vectors
    are zero-padded, and duplicates share a code. Null and duplicate ids are handled by :func:`deduplicate_by_key`;
    other columns are ignored regardless of name.
    """
    valid_df = _filter_valid_vectors(vectors)
    distinct_df = materialize(
        valid_df.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.expr("count(*) AS n")
        )
    )
    duplicates_df = distinct_df.filter("n > 1").selectExpr(
        "vector", "vec_id AS first_id"
    )
    duplicate_ids = materialize(
        valid_df.join(duplicates_df, "vector"), "first_id", "vec_id"
    )
    distinct_df = distinct_df.select("vec_id", "vector")
    num_vectors, dimensions = distinct_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()

    _, sample = _sample_vectors(
        distinct_df, max(training_components // dimensions, 1), dimensions
    )
    num_cells = min(4 * math.isqrt(num_vectors), len(sample) // 8) + 1
    quantizer = Quantizer.fit(
        sample if num_vectors else np.ones((1, 1)), num_cells, min_bits, seed
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, 4 * quantizer.rotation.shape[1]):
            cell, (bits, *scalars) = quantizer.encode(
                _to_unit_vectors(block["vector"], dimensions)
            )
            bits = Texts(
                bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            ).to_arrow()
            columns = [block["vec_id"], cell.astype(np.int32), bits, *scalars]
            yield pa.record_batch(columns, ["vec_id", "cell", *Codes._fields])

    codes = materialize(distinct_df.mapInArrow(encode, _CODES_SCHEMA))
    cell_sizes = dict(codes.groupBy("cell").count().collect())
    cell_sizes = np.array(
        [cell_sizes.get(cell, 0) for cell in range(len(quantizer.centres))]
    )
    return BitIndex(distinct_df, codes, duplicate_ids, quantizer, cell_sizes)


def nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 5,
    probing: ProbeConfig = ProbeConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's approximate top ``k``.

    Self-matches are excluded and ties are broken by smallest id. If there are fewer than ``k`` other vectors, all
    are returned. Queries are validated like indexed vectors. No queries, or an empty index, gives an empty result.
    """
    return _search_index(_filter_valid_vectors(queries), index, k, probing)


def estimate_probe_count(
    index: BitIndex,
    queries: DataFrame,
    k: int = 5,
    probing: ProbeConfig = ProbeConfig(),
) -> int:
    """Return the number of cells a search for these queries would probe. Unclustered data needs a large fraction."""
    return _calibrate_probe_count(index, _filter_valid_vectors(queries), k, probing)


@self_cleaning
def _search_index(
    queries: DataFrame, index: BitIndex, k: int, probing: ProbeConfig
) -> DataFrame:
    """Find and rerank candidates, searching for ``k + 1`` neighbours because a query may match itself."""
    queries = materialize(queries)
    candidates = materialize(
        _find_candidates(
            index,
            queries,
            k + 1,
            _calibrate_probe_count(index, queries, k, probing),
            probing,
        )
    )
    top_candidates = top_k(
        candidates, ["query_id"], [F.desc("estimate"), "vec_id"], 3 * k + 1
    )
    top_candidates = materialize(_score_pairs(top_candidates, index, queries))
    thresholds = top_k(top_candidates, ["query_id"], [F.desc("score")], k + 1).filter(
        F.col("rank") == k + 1
    )
    remaining = candidates.join(
        materialize(thresholds, "query_id", "score"), "query_id"
    ).filter("at_most >= score")
    remaining = materialize(remaining).join(
        top_candidates, ["query_id", "vec_id"], "left_anti"
    )

    duplicate_ids = prepare_for_skew_join(
        top_k(index.copies, ["first_id"], ["vec_id"], k + 1).drop("rank")
    )
    scored = top_candidates.union(
        _score_pairs(remaining, index, queries)
    ).withColumnRenamed("vec_id", "first_id")
    scored = scored.join(duplicate_ids, "first_id", "left").withColumn(
        "vec_id", F.coalesce("vec_id", "first_id")
    )
    nearest = top_k(
        scored.filter("vec_id <> query_id"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    df = deduplicate_by_key(
        vectors.selectExpr(
            "bigint(vec_id)", f"CAST(embedding AS array<{dtype}>) AS vector"
        ),
        "vec_id",
    )
    return df.filter(f"{all_finite} AND exists(vector, x -> x <> 0)")


def _sample_vectors(
    df: DataFrame, most: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and unit vectors of up to ``most`` rows, sampled by hash of id."""
    sampled_ids = F.broadcast(
        df.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(most)
    )
    sample = df.join(sampled_ids, "vec_id").toArrow().sort_by("vec_id")
    return sample["vec_id"].to_numpy(), _to_unit_vectors(
        sample["vector"].combine_chunks(), dimensions
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_VALUES_PER_BATCH // values_per_row, 1)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Zero-pad vectors to at least ``dimensions`` and scale each by a power of two so squaring cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return l2_normalize(_to_scaled_matrix(vectors, dimensions))[:, :dimensions]


def _calibrate_probe_count(
    index: BitIndex, queries: DataFrame, k: int, probing: ProbeConfig
) -> int:
    """Choose the probe count from the cell ranks of sample queries' exact neighbours, found in one full scan."""
    num_cells, dimensions = index.quantizer.centres.shape
    min_probes = math.ceil(
        probing.min_codes * num_cells / max(index.cell_sizes.sum(), 1)
    )
    if min_probes >= num_cells:
        return num_cells
    query_ids, sample = _sample_vectors(queries, probing.trial_queries, dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = _CandidateLists(len(sample), k)
        for block in _blocks(batches, len(sample) + dimensions):
            ids = block["vec_id"].to_numpy()
            scores = np.where(
                query_ids[:, None] == ids,
                -2,
                sample @ _to_unit_vectors(block["vector"], dimensions).T,
            )
            candidates.add(np.arange(len(sample)), ids, scores, np.zeros_like(scores))
        yield pa.record_batch(candidates.pruned()[:3], ["trial", "vec_id", "score"])

    scored = index.vectors.mapInArrow(
        score_batches, "trial bigint, vec_id bigint, score double"
    )
    nearest = materialize(top_k(scored, ["trial"], [F.desc("score"), "vec_id"], k))
    nearest = index.codes.join(nearest, "vec_id").select("trial", "cell").toArrow()
    cell_ranks = (
        np.argsort(np.argsort(-index.quantizer.closeness(sample), axis=1), axis=1) + 1
    )
    required_probes = cell_ranks[
        nearest["trial"].to_numpy(), nearest["cell"].to_numpy()
    ]
    return max(
        (
            math.ceil(np.quantile(required_probes, probing.recall))
            if len(required_probes)
            else 1
        ),
        min_probes,
    )


def _find_candidates(
    index: BitIndex,
    queries: DataFrame,
    wanted: int,
    num_probes: int,
    probing: ProbeConfig,
) -> DataFrame:
    """Return the candidates that could be in a query's top ``wanted`` within each shard it probes."""
    quantizer = index.quantizer
    sizes = index.cell_sizes
    starts = offsets(index.cell_sizes)
    dimensions, num_bits = quantizer.rotation.shape
    min_shards = min(
        get_task_count(queries.sparkSession),
        int(starts[-1]) // _SMALLEST_SHARD + 1,
        _MOST_SMALL_SHARDS,
    )
    num_shards = max(
        math.ceil(starts[-1] * num_bits / 8 / probing.shard_bytes), min_shards
    )
    codes_per_shard = int(starts[-1]) // num_shards + 1
    first_cells = np.searchsorted(
        starts[1:], codes_per_shard * np.arange(num_shards), "right"
    )
    end_cells = np.searchsorted(
        starts[:-1], codes_per_shard * np.arange(1, num_shards + 1)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, len(sizes) + num_shards * dimensions):
            similarity = np.where(
                sizes > 0,
                quantizer.closeness(_to_unit_vectors(block["vector"], dimensions)),
                -2,
            )
            kth = -min(max(num_probes, wanted), len(sizes))
            cutoffs = (
                np.partition(similarity, kth, axis=1)[:, kth] - _ROUNDING_TOLERANCE
            )
            cumulative_probes = np.pad(
                (similarity >= cutoffs[:, None]).cumsum(axis=1), ((0, 0), (1, 0))
            )
            rows, shard = np.nonzero(
                cumulative_probes[:, end_cells] > cumulative_probes[:, first_cells]
            )
            yield block.take(rows).append_column("floor", cutoffs[rows]).append_column(
                "shard", shard.astype(np.int32)
            )

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches(batches), lambda batch: batch["shard"][0]
        ):
            yield from _scan_shard(shard_batches, quantizer, wanted, probing.confidence)

    # Hash each cell's codes across its global offset range, so an oversized cell spans several shards.
    cell_ranges = queries.sparkSession.createDataFrame(
        pa.table(
            {
                "cell": np.arange(len(sizes), dtype=np.int32),
                "start": starts[:-1],
                "size": sizes,
            }
        )
    )
    shard_expr = (
        f"int((start + pmod(xxhash64(vec_id), size)) DIV {codes_per_shard}) AS shard"
    )
    codes = index.codes.join(F.broadcast(cell_ranges), "cell").selectExpr(
        "* EXCEPT (start, size)", shard_expr
    )
    routed_queries = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, floor double, shard int"
    )
    combined_df = codes.unionByName(
        routed_queries, allowMissingColumns=True
    ).repartitionById(num_shards, "shard")
    sorted_df = combined_df.sortWithinPartitions("shard", F.asc_nulls_last("cell"))
    return sorted_df.mapInArrow(
        scan_shards, "query_id bigint, vec_id bigint, estimate double, at_most double"
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at shard boundaries and between code rows and query rows."""
    for batch in batches:
        is_start = is_group_start(
            batch["shard"].to_numpy(),
            batch["cell"].is_null().to_numpy(zero_copy_only=False),
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
        )


def _scan_shard(
    batches: Iterator[pa.RecordBatch],
    quantizer: Quantizer,
    wanted: int,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's codes, then stream its queries against them. Codes must come first, sorted by cell."""
    buffered = []
    while (batch := next(batches, None)) is not None and not batch["cell"].null_count:
        buffered.append(batch)
    if batch is None or not buffered:
        return
    buffered = pa.concat_batches(buffered)
    ids = buffered["vec_id"].to_numpy()
    cells = buffered["cell"].to_numpy()
    codes = [
        Texts.of(buffered["bits"]).data.reshape(len(ids), -1),
        *(buffered[name].to_numpy() for name in Codes._fields[1:]),
    ]
    chunk_size = math.isqrt(_VALUES_PER_BATCH) // 2
    starts = np.flatnonzero(is_group_start(cells, np.arange(len(ids)) // chunk_size))
    for block in _blocks(chain([batch], batches), max(len(starts), chunk_size)):
        queries = _to_unit_vectors(block["vector"], len(quantizer.rotation))
        candidates = _CandidateLists(len(block), wanted)
        is_probed = (
            quantizer.closeness(queries, cells[starts]).T >= block["floor"].to_numpy()
        )
        for (start, end), query_rows in zip(
            pairwise([*starts, len(ids)]), map(np.flatnonzero, is_probed)
        ):
            if len(query_rows):
                chunk = Codes(*(column[start:end] for column in codes))
                estimates, errors = quantizer.estimates(
                    queries[query_rows], cells[start], chunk
                )
                candidates.add(
                    query_rows,
                    ids[start:end],
                    estimates,
                    confidence * errors + _ROUNDING_TOLERANCE,
                )
        query_idx, candidate_ids, estimates, errors = candidates.pruned()
        columns = [
            block["vec_id"].take(query_idx),
            candidate_ids,
            estimates,
            estimates + errors,
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "estimate", "at_most"])


class _CandidateLists:
    """Tracks each query's candidates whose upper bound reaches the ``wanted``-th best lower bound seen so far.

    The combined error of two estimates is sqrt(2) times the error of either, so the lower bounds are tightened.
    """

    def __init__(self, queries: int, wanted: int) -> None:
        self._bars = np.full(queries, -np.inf)
        self._wanted = wanted
        self._room = 4 * wanted * queries
        self._held = [
            [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)]
        ]

    def add(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        estimates: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        if len(ids) >= self._wanted:
            is_new = np.isinf(self._bars[queries])
            lower_bounds = estimates[is_new] - _LOWER_BOUND_FACTOR * errors[is_new]
            self._bars[queries[is_new]] = np.partition(
                lower_bounds, -self._wanted, axis=1
            )[:, -self._wanted]
        selected = np.nonzero(estimates + errors >= self._bars[queries, None])
        self._held.append(
            [
                queries[selected[0]],
                ids[selected[1]],
                estimates[selected],
                errors[selected],
            ]
        )
        self._room -= len(selected[0])
        if self._room < 0:
            self._room = len(self.pruned()[0]) + 4 * self._wanted * len(self._bars)

    def pruned(self) -> list[np.ndarray]:
        """Prune the buffer and return the query index, id, estimate and error of each remaining candidate."""
        queries, _, estimates, errors = columns = [
            np.concatenate(column) for column in zip(*self._held)
        ]
        lower_bounds = estimates - _LOWER_BOUND_FACTOR * errors
        kth_idx = np.lexsort((-lower_bounds, queries))[
            concat_ranges(1, np.bincount(queries)) == self._wanted
        ]
        self._bars[queries[kth_idx]] = lower_bounds[kth_idx]
        selected = estimates + errors >= self._bars[queries]
        self._held = [[column[selected] for column in columns]]
        return self._held[0]


def _score_pairs(pairs: DataFrame, index: BitIndex, queries: DataFrame) -> DataFrame:
    """Compute each pair's exact cosine similarity, summing row by row so that equal vectors get equal scores."""
    dimensions = len(index.quantizer.rotation)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, dimensions):
            query_vectors = _to_scaled_matrix(block["asked"], dimensions)
            vectors = _to_scaled_matrix(block["vector"], dimensions)
            norms = np.linalg.norm(query_vectors, axis=1) * np.linalg.norm(
                vectors, axis=1
            )
            cosines = (query_vectors[:, :dimensions] * vectors).sum(axis=1) / norms
            yield block.select(["query_id", "vec_id"]).append_column("score", cosines)

    candidate_vectors = (
        pairs.select("query_id", "vec_id")
        .hint("shuffle_hash")
        .join(index.vectors, "vec_id")
    )
    vector_pairs = candidate_vectors.join(
        queries.toDF("query_id", "asked").hint("shuffle_hash"), "query_id"
    )
    return vector_pairs.mapInArrow(
        score_batches, "query_id bigint, vec_id bigint, score double"
    )
