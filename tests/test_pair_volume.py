"""The shuffle volume of pair operators scales with the number of ratings, not co-ratings."""

import random

import pytest
from pyspark.sql import functions as F

from reelkin.operators import measures, similarity, tuning
from reelkin.operators.ratings import current_ratings
from tests.made_up import make_df, rated, make_ratings_df, rows_of
from tests.measuring import work_done
from tests.test_pairing_disk import make_pair_ratings, make_low_overlap_ratings

HISTORIES, LENGTH = 14, 400
SINGLE_RATER_PAIR_COUNT = HISTORIES * LENGTH * (LENGTH - 1) // 2


@pytest.fixture
def ratings(spark):
    """Return ratings that produce over a million pairs with one co-rating and one pair with eleven."""
    disjoint = [(movie // LENGTH, movie) for movie in range(HISTORIES * LENGTH)]
    overlapping = [(-user, movie) for user in range(1, 12) for movie in (-2, -1)]
    return make_ratings_df(
        spark, [rated(user, movie, 4.0) for user, movie in disjoint + overlapping]
    )


def collect_and_assert_low_shuffle(spark, build_df):
    with work_done(spark) as metrics:
        rows = rows_of(build_df())
    assert metrics.shuffled_rows < SINGLE_RATER_PAIR_COUNT / 10
    return rows


def test_funnel_counts_pairs_without_shuffling_them(spark, ratings):
    titles_df = make_df(spark, [], "movie_id bigint, title string")
    count = HISTORIES * LENGTH + 22
    rows = collect_and_assert_low_shuffle(
        spark, lambda: tuning.count_funnel_stages(ratings, titles_df)
    )
    assert rows == [
        (
            count,
            count,
            HISTORIES + 11,
            SINGLE_RATER_PAIR_COUNT + 11,
            SINGLE_RATER_PAIR_COUNT + 1,
            1,
            1,
            1,
            0,
            0,
        )
    ]


def test_threshold_sweep_does_not_shuffle_low_support_pairs(spark, ratings):
    rows = collect_and_assert_low_shuffle(
        spark, lambda: tuning.sweep_thresholds(ratings, [5, 25], [0.9])
    )
    assert rows == [(5, 0.9, 1, 2), (25, 0.9, 0, 0)]


def test_pair_stats_returns_all_pairs_without_shuffling_them(spark, ratings):
    agg_exprs = ["count(*)", "sum(sum_xy)"]
    rows = collect_and_assert_low_shuffle(
        spark, lambda: similarity.pair_stats(ratings).selectExpr(*agg_exprs)
    )
    assert rows == [(SINGLE_RATER_PAIR_COUNT + 1, 16 * (SINGLE_RATER_PAIR_COUNT + 11))]


def test_time_decay_does_not_shuffle_low_support_pairs(spark, ratings):
    rows = collect_and_assert_low_shuffle(
        spark, lambda: measures.time_decayed_pairs(ratings)
    )
    assert rows == [(-2, -1, pytest.approx(1), 11, 11)]


def test_similarities_do_not_shuffle_low_support_pairs(spark, ratings):
    assert collect_and_assert_low_shuffle(
        spark, lambda: similarity.item_similarities(ratings)
    ) == [(-2, -1, 1.0, 11)]


def test_few_duplicate_ratings_do_not_trigger_extra_full_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    singletons = [(user, user, 4.0) for user in range(1, 5001)]
    duplicates = [(-1, 0, 2.0), (-1, 0, 1.0), (-2, 0, 1.0), (-2, 0, 3.0), (-2, 0, 2.0)]
    with work_done(spark) as baseline_metrics:
        assert rows_of(similarity.pair_stats(make_df(spark, singletons))) == []
    with work_done(spark) as metrics:
        assert rows_of(
            similarity.pair_stats(make_df(spark, singletons + duplicates))
        ) == [(0, 0, 4, 7.0, 26.0, 13.0)]
    assert metrics.shuffled_rows - baseline_metrics.shuffled_rows < len(singletons) / 10


def test_co_rated_pairs_does_not_shuffle_ratings_of_other_movies(spark, ratings):
    with work_done(spark) as metrics:
        rows = rows_of(
            similarity.co_rated_pairs(
                ratings, make_df(spark, [(-2, -1)], "movie_a bigint, movie_b bigint")
            )
        )
    assert rows == [(-2, -1, 4.0, 4.0, 11)]
    assert metrics.shuffled_rows < HISTORIES * LENGTH / 10


def test_pair_stats_partition_skew_is_bounded(spark, settings):
    stripe_count = 2 * spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(stripe_count)})
    pairs_df = similarity.pair_stats(
        make_df(spark, make_low_overlap_ratings(movies=50_000))
    )
    counts = [
        count
        for _, count in pairs_df.groupBy(F.spark_partition_id())
        .sum("co_ratings")
        .collect()
    ]
    assert sum(counts) == 400 * 80 * 79 // 2
    assert max(counts) < 2.3 * sum(counts) / stripe_count


def test_time_decay_shuffles_rating_rows_once(spark):
    rows = [
        rated(*row) for row in make_low_overlap_ratings() + make_pair_ratings(11)
    ] + [rated(-1, -1, 0.5, "2021-01-01")]
    with work_done(spark) as metrics:
        pairs = rows_of(
            measures.time_decayed_pairs(current_ratings(make_ratings_df(spark, rows)))
        )
    assert pairs == [(-2, -1, pytest.approx(1), 11, 11)]
    assert metrics.shuffled_rows < 1.9 * len(rows)


def test_pair_table_parquet_size_is_dominated_by_id_columns(spark, tmp_path):
    rng = random.Random(0)
    ratings = [(movie // 1000, movie, rng.randint(1, 10) / 2) for movie in range(3000)]
    pairs_df = similarity.cosine_scores(similarity.pair_stats(make_df(spark, ratings)))

    def write_and_get_size(df, name):
        df.write.parquet(str(tmp_path / name))
        return sum(file.stat().st_size for file in (tmp_path / name).glob("*.parquet"))

    assert write_and_get_size(pairs_df, "whole") < 1.5 * write_and_get_size(
        pairs_df.select("movie_a", "movie_b"), "ids"
    )
    arrow_table = spark.read.parquet(str(tmp_path / "whole")).toArrow()
    x, y = (
        [ratings[movie][2] for movie in arrow_table[id_col].to_pylist()]
        for id_col in ("movie_a", "movie_b")
    )
    assert len(arrow_table) == 3 * 1000 * 999 // 2
    assert arrow_table["sum_xx"].to_pylist() == [a * a for a in x]
    assert arrow_table["sum_xy"].to_pylist() == [a * b for a, b in zip(x, y)]
