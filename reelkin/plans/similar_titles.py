"""Queries that run the similar-titles pipeline on typed tables, end to end or up to an intermediate stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.scores import is_finite
from reelkin.operators import neighbours, similarity
from reelkin.operators.catalog import attach_titles
from reelkin.operators.histories import user_histories
from reelkin.operators.ratings import incomplete_ratings, valid_ratings
from reelkin.plans import inputs
from reelkin.scratch import new_scratch_path
from reelkin.sources.datasets import store_histories, store_similarities
from reelkin.sources.neighbour_files import (
    FILE_COUNT,
    read_neighbours,
    write_neighbours,
)
from reelkin.sources.tables import read_table
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds


def similar_titles_from_tables(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each title's most similar titles from the ``ratings`` and ``movies`` tables."""
    return neighbours.similar_items(
        inputs.load_valid_ratings(spark, data_dir),
        inputs.catalog(spark, data_dir),
        thresholds,
    )


def validate_ratings(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return valid ratings and quarantine incomplete rows with the names of their missing fields."""
    ratings = inputs.ratings(spark, data_dir)
    incomplete_ratings(ratings).write.parquet(
        quarantine_path or new_scratch_path(spark, "quarantine")
    )
    return valid_ratings(ratings)


def histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating history entries, ordered by movie and rating."""
    return user_histories(inputs.load_valid_ratings(spark, data_dir)).listing()


def stored_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user histories to a dataset and read their entries back."""
    rating_histories = user_histories(inputs.load_valid_ratings(spark, data_dir))
    return store_histories(
        rating_histories, new_scratch_path(spark, "histories")
    ).listing()


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums, support and raw cosine similarity for all co-rated pairs, so any threshold can be applied later."""
    return similarity.cosine_scores(
        similarity.pair_stats(inputs.load_valid_ratings(spark, data_dir))
    )


def supported_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums and raw cosine similarity for pairs above the support threshold, regardless of score."""
    stats = similarity.pair_stats(
        inputs.load_valid_ratings(spark, data_dir), DEFAULT_THRESHOLDS.support_above
    )
    return similarity.cosine_scores(stats)


def rounded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded ranking score for each pair above the support threshold."""
    return similarity.round_scores(supported_scores(spark, data_dir))


def unrounded_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs with their sums and unrounded cosine similarity."""
    return similarity.filter_similar(supported_scores(spark, data_dir))


def item_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs of movie IDs with their rounded scores."""
    return similarity.item_similarities(inputs.load_valid_ratings(spark, data_dir))


def stored_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write similar pairs to a dataset and read them back."""
    return store_similarities(
        item_similarities(spark, data_dir), new_scratch_path(spark, "similarities")
    )


def titled_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all similar pairs with both titles, before top-N filtering."""
    return attach_titles(
        item_similarities(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def ranked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pairs per title, before low-support pairs are filtered out."""
    return neighbours.top_neighbours(titled_similarities(spark, data_dir))


def confident_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs that meet the minimum support for publishing, regardless of rank."""
    return neighbours.filter_confident(item_similarities(spark, data_dir))


def confident_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours per movie ID, filtering on support before ranking to produce fuller lists."""
    return neighbours.top_neighbours(confident_pairs(spark, data_dir), by="movie_a")


def published_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of rating values per published pair to explain its score."""
    return similarity.co_rated_pairs(
        inputs.load_valid_ratings(spark, data_dir),
        similar_titles_from_tables(spark, data_dir),
    )


def clustered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition published rows for writing, with each list in a single partition, sorted by title and rank."""
    return neighbours.cluster_neighbours(
        similar_titles_from_tables(spark, data_dir), FILE_COUNT
    )


def written_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published rows to text files and read them back."""
    path = new_scratch_path(spark, "lists")
    write_neighbours(similar_titles_from_tables(spark, data_dir), path)
    return read_neighbours(spark, path)


def previewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first published rows by title and rank as a preview of the run."""
    return neighbours.preview_neighbours(similar_titles_from_tables(spark, data_dir))


def similar_suppliers_from_orders(
    spark: SparkSession,
    data_dir: str,
    user_col: str = "o_custkey",
    item_col: str = "l_suppkey",
    rating_col: str = "l_quantity",
    score_above: float = 0.7,
) -> DataFrame:
    """Find similar suppliers, using the total quantity per customer and supplier as an implicit rating."""
    orders = read_table(spark, data_dir, "orders")
    line_items = read_table(spark, data_dir, "lineitem")
    purchases = (
        line_items.join(orders, line_items.l_orderkey == orders.o_orderkey)
        .filter(is_finite(rating_col))
        .groupBy(user_col, item_col)
        .agg(F.sum(rating_col).alias(rating_col))
    )
    ratings = valid_ratings(purchases, user_col, item_col, rating_col)
    pairs = similarity.similar_pairs(ratings, Thresholds(score_above=score_above))
    ranked = neighbours.top_neighbours(pairs, by="movie_a")
    return ranked.withColumnsRenamed({"movie_a": "supplier_a", "movie_b": "supplier_b"})
