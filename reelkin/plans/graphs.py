"""Queries on the user-movie rating graph and the movie similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators import graph
from reelkin.operators.communities import find_communities
from reelkin.operators.neighbours import neighbour_lists
from reelkin.operators.ratings import RATING_FIELDS, rater_counts
from reelkin.operators.similarity import similar_pairs
from reelkin.plans import inputs
from reelkin.scratch import materialize


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that remain after iteratively pruning all low-degree users and movies."""
    return graph.dense_core(
        inputs.load_current_ratings(spark, data_dir).select(*RATING_FIELDS)
    )


def mutual_neighbour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual nearest-neighbour graph."""
    edges = graph.mutual_links(inputs.lists(spark, data_dir))
    degrees = edges.groupBy("movie_id").agg(F.expr("int(count(*)) AS link_count"))
    return degrees.join(graph.connected_groups(edges), "movie_id")


def neighbour_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each movie in the neighbour graph."""
    return graph.pagerank(inputs.lists(spark, data_dir))


def genre_crossover_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top movies outside each genre by personalized PageRank on the neighbour graph."""
    return graph.genre_crossovers(
        inputs.lists(spark, data_dir), inputs.load_genre_sets(spark, data_dir)
    )


def neighbour_reachability(
    spark: SparkSession, data_dir: str, start_count: int = 10
) -> DataFrame:
    """Compute each rated movie's minimum hop count from the most-rated movies in the neighbour graph."""
    ratings = materialize(inputs.load_current_ratings(spark, data_dir), *RATING_FIELDS)
    movies = materialize(rater_counts(ratings))
    start_nodes = movies.orderBy(F.desc("raters"), "movie_id").limit(start_count)
    distances = graph.nearest_starts(
        neighbour_lists(similar_pairs(ratings)), start_nodes
    )
    return movies.select("movie_id").join(distances, "movie_id", "left")


def similarity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of similar movies, for use as browsing categories."""
    return find_communities(inputs.pairs(spark, data_dir))
