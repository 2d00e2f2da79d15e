"""Segment users by clustering their genre profiles."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.models.clustering import with_clusters
from reelkin.operators.skew import find_hot_keys, with_global_row_number
from reelkin.scratch import materialize, new_scratch_path, self_cleaning, write_table


@self_cleaning
def cluster_tastes(
    audiences: DataFrame, genre_sets: DataFrame, clusters: int = 12, min_rated: int = 5
) -> DataFrame:
    """Assign a cluster to each user who rated at least ``min_rated`` movies that have a genre.

    A user's profile is the fraction of those movies in each genre, and ``distance`` is the Euclidean
    distance from the profile to its cluster centroid.
    """
    rated_genres = materialize(
        audiences.join(genre_sets, "movie_id").select("user_id", "genres")
    )
    genre_shares = materialize(
        rated_genres.join(
            find_hot_keys(rated_genres, ["user_id"], min_rated - 1), "user_id"
        )
        .selectExpr("user_id", "int(key_rows) AS rated", "explode(genres) AS genre")
        .groupBy("user_id", "rated", "genre")
        .agg(F.expr("count(*) / rated AS share"))
    )
    assignments = with_clusters(
        _build_profile_vectors(genre_shares), clusters, passes=40
    )
    return _with_distances(genre_shares.join(assignments, "user_id"), assignments)


def _build_profile_vectors(genre_shares: DataFrame) -> DataFrame:
    """Build sparse ``features``, one dimension per genre, by writing MLlib's struct layout and reading it as VectorUDT."""
    genres = materialize(
        with_global_row_number(genre_shares.select("genre").distinct(), ["genre"])
    )
    vector_expr = f"struct(0Y AS type, {genres.count()} AS size, profile.dimension AS indices, profile.share AS values)"
    profiles = (
        genre_shares.join(genres, "genre")
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(position - 1) AS dimension, share))) AS profile"
            )
        )
        .selectExpr("user_id", f"{vector_expr} AS features")
    )
    schema = StructType([profiles.schema["user_id"]]).add("features", VectorUDT())
    return write_table(
        profiles, new_scratch_path(genre_shares.sparkSession, "profiles"), schema
    )


def _with_distances(genre_shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each user's distance to their centroid. Genres absent from a profile add the squared centroid value."""
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    centroids = materialize(
        genre_shares.groupBy("cluster_id", "genre")
        .agg(F.expr("sum(share) AS total"))
        .join(cluster_sizes, "cluster_id")
        .selectExpr("cluster_id", "genre", "total / cluster_size AS mean")
        .selectExpr(
            "*", "sum(mean * mean) OVER (PARTITION BY cluster_id) AS all_squares"
        )
    )
    squared_distance = (
        "sum(pow(share - mean, 2)) + greatest(first(all_squares) - sum(mean * mean), 0)"
    )
    return (
        genre_shares.join(centroids, ["cluster_id", "genre"])
        .groupBy("user_id", "rated", "cluster_id")
        .agg(F.expr(f"sqrt({squared_distance}) AS distance"))
    )
