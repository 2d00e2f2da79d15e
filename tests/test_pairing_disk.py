"""Pair generation shuffles few bytes per rating, regardless of session partitioning and ID hashing."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from reelkin.functions.terms import once
from reelkin.operators import skew, stripes, tuning
from reelkin.operators.pairing import direct_sums
from tests.made_up import make_df, rows_of
from tests.measuring import work_done


def make_low_overlap_ratings(movies=8000):
    """Generate randomly ordered ratings with over a million co-ratings and at most five common raters per pair."""
    rng = random.Random(0)
    ratings = [
        (user, movie, 4.0)
        for user in range(400)
        for movie in rng.sample(range(movies), 80)
    ]
    return rng.sample(ratings, len(ratings))


def make_pair_ratings(user_count):
    return [
        (-user, movie, 4.0) for user in range(1, user_count + 1) for movie in (-2, -1)
    ]


def test_threshold_sweep_shuffles_rating_rows_once(spark):
    ratings = make_low_overlap_ratings() + make_pair_ratings(11)
    with work_done(spark) as metrics:
        assert rows_of(
            tuning.sweep_thresholds(make_df(spark, ratings), [5], [0.9])
        ) == [(5, 0.9, 1, 2)]
    assert metrics.shuffled_rows < 1.9 * len(ratings)


def test_hash_collisions_do_not_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(stripes, "PLAIN_PAIRS", 0)
    rng = random.Random(0)
    colliding_ids = [-1 - i * (2**31 - 1) for i in (2, 1, 0)]
    assert len(set(stripes.hash_fraction(np.array(colliding_ids)))) == 1
    entries = [
        (-user, movie) for user in range(1, 9) for movie in rng.sample(colliding_ids, 3)
    ]
    entries += [(user, user) for user in range(20_000)]
    sums_df = direct_sums(
        make_df(spark, entries, "user_id bigint, movie_id bigint"), {"met": once}
    )
    assert rows_of(sums_df) == [(*pair, 8) for pair in combinations(colliding_ids, 2)]


def test_skewed_key_is_aggregated_by_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, nullif(id DIV 10, 250)) AS key", "id DIV 2 AS member"
    )
    aggregated_df = skew.aggregate_clustered(
        df, "key", "member", [F.count("*")], slice_rows=200
    )
    assert rows_of(aggregated_df) == rows_of(df.groupBy("key", "member").count())
    partition_counts_df = (
        aggregated_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert [row.key for row in partition_counts_df.collect() if row["count"] > 1] == [0]
