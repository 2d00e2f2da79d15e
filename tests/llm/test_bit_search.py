"""Test the error bounds of one-bit quantization and nearest-neighbour recall against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelkin.llm.bit_codes import Quantizer
from reelkin.llm.bit_search import (
    ProbeConfig,
    build_index,
    nearest_neighbours,
    estimate_probe_count,
)
from tests.llm.made_up import with_conflicting_columns
from tests.measuring import work_done


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_estimates_are_unbiased_and_mostly_within_error_bound():
    vectors, queries = l2_normalize(
        np.random.default_rng(0).standard_normal((1000, 48)) + 0.5
    ).reshape(2, 500, 48)
    quantizer = Quantizer.fit(vectors, 1, 256, seed=0)
    _, codes = quantizer.encode(vectors)
    assert codes.bits.shape == (500, 32)
    estimates, bounds = quantizer.estimates(queries, 0, codes)
    errors = estimates - queries @ vectors.T
    assert abs(errors.mean()) < 0.005
    assert 0.92 < np.mean(np.abs(errors) <= 1.9 * bounds) < 0.97


@pytest.mark.parametrize("size, dimensions, shift", [(4000, 64, 0.0), (1500, 300, 1.0)])
def test_recall_against_brute_force_with_multiple_shards(
    spark, size, dimensions, shift
):
    vectors = np.random.default_rng(size).standard_normal((size, dimensions)) + shift
    df = spark.createDataFrame(
        pa.table({"vec_id": range(size), "embedding": list(vectors)})
    )
    small_shards = ProbeConfig(shard_bytes=10_000)
    neighbours = nearest_neighbours(
        build_index(df), df.where("vec_id % 5 = 0"), probing=small_shards
    ).toPandas()
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    assert len(neighbours) == size
    np.testing.assert_allclose(
        neighbours.score, cosines[neighbours.query_id, neighbours.vec_id], rtol=1e-12
    )
    assert (
        np.mean(
            neighbours.score
            >= np.sort(cosines, axis=1)[neighbours.query_id, -5] - 1e-12
        )
        >= 0.98
    )


def write_and_read_vectors(spark, path, vectors):
    embeddings = pa.FixedSizeListArray.from_arrays(
        vectors.ravel(), vectors.shape[1]
    ).cast(pa.list_(pa.float64()))
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": embeddings}),
        path,
        row_group_size=5000,
    )
    return spark.read.parquet(str(path))


def recall(neighbours, vectors):
    cosines = l2_normalize(vectors[::50]) @ l2_normalize(vectors).T
    assert len(neighbours) == 5 * len(cosines)
    return np.mean(
        neighbours.score
        >= np.partition(cosines, -6, axis=1)[neighbours.query_id // 50, -6] - 1e-12
    )


def make_clustered_vectors(size, spread):
    rng = np.random.default_rng(size)
    centroids = rng.standard_normal((size // 100, 32))
    return centroids[
        rng.integers(len(centroids), size=size)
    ] + spread * rng.standard_normal((size, 32))


@pytest.mark.parametrize(
    "spread, most_probed", [(0.5, 0.1), (100, 0.35)], ids=["clusters", "no clusters"]
)
def test_recall_holds_and_shuffle_scales_linearly_at_10x_input(
    spark, tmp_path, spread, most_probed
):
    shuffled_bytes = []
    for size in (6000, 60_000):
        df = write_and_read_vectors(
            spark, tmp_path / str(size), vectors := make_clustered_vectors(size, spread)
        )
        with work_done(spark) as metrics:
            index, queries = build_index(df), df.where("vec_id % 50 = 0")
            neighbours = nearest_neighbours(index, queries).toPandas()
        assert recall(neighbours, vectors) >= 0.93
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert shuffled_bytes[1] < 14 * shuffled_bytes[0]
    assert estimate_probe_count(index, queries) < most_probed * len(index.cell_sizes)


def test_handles_skew_from_duplicate_and_near_duplicate_vectors(spark, tmp_path):
    vectors = make_clustered_vectors(9000, 1.0)
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 1e-3 * vectors[1::3]
    df = write_and_read_vectors(spark, tmp_path / "vectors", vectors)
    index = build_index(df)
    with work_done(spark) as metrics:
        neighbours = nearest_neighbours(
            index, df.where("vec_id % 50 = 0"), probing=ProbeConfig(min_codes=1)
        ).toPandas()
    assert index.codes.count() == 6001
    assert recall(neighbours, vectors) >= 0.93
    assert neighbours[neighbours.query_id == 0].vec_id.tolist() == [3, 6, 9, 12, 15]
    assert neighbours[neighbours.query_id == 150].vec_id.tolist() == [0, 3, 6, 9, 12]
    assert metrics.shuffled_rows < 60 * 3000 / 2


def test_handles_ties_edge_case_inputs_and_fewer_than_k_candidates(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [2.0]),
        (4, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (6, []),
        (7, None),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [1.0, float("nan")]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )
    neighbours = nearest_neighbours(build_index(df), df.where("vec_id >= 5"))
    assert sorted(neighbours.collect()) == [
        (5, 1, 3, 1.0),
        (5, 2, 4, 1.0),
        (5, 3, 2, -1.0),
    ]
