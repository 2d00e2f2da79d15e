"""Entity resolution across sources that use different movie ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.titles import match_key
from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import materialize
from reelkin.session import get_task_count

# A match key with a wildcard substituted for one character (width 1) or inserted (width 0). Two keys share a
# pattern if and only if their edit distance is at most 1. Hashing keeps rows small for long titles.
_PATTERN = "unhex(md5(concat(left(title_key, place), '*', substr(title_key, place + 1 + width))))"


def match_titles(titles: DataFrame, target: DataFrame) -> DataFrame:
    """Match each movie in ``titles`` to a ``target`` movie whose title is within edit distance 1.

    Titles are compared by match key. The match with the fewest ``edits`` is chosen, with ties broken by
    lower id; unmatched movies have null ``matched_id`` and ``edits``. The target is deduplicated to one id
    per key and per pattern before each join, which avoids pairwise title comparisons and join fan-out
    from near-duplicate titles.
    """
    source_movies = materialize(
        titles.select("movie_id", match_key("title").alias("title_key"))
    )
    source_keys = source_movies.select("title_key").filter("title_key <> ''").distinct()
    target_keys = materialize(
        target.groupBy(match_key("title").alias("title_key"))
        .agg(F.expr("min(movie_id) AS matched_id"))
        .filter("title_key <> ''")
    )
    lowest_id = F.expr("min(matched_id) AS matched_id")
    fuzzy_matches = (
        _with_patterns(source_keys.join(target_keys, "title_key", "left_anti"))
        .join(
            prepare_for_skew_join(
                _with_patterns(target_keys).groupBy("pattern").agg(lowest_id)
            ),
            "pattern",
        )
        .groupBy("key_digest")
        .agg(lowest_id, F.lit(1).alias("edits"))
    )
    exact_matches = target_keys.selectExpr(
        "md5(title_key) AS key_digest", "matched_id", "0 AS edits"
    )
    return (
        source_movies.selectExpr("movie_id", "md5(title_key) AS key_digest")
        .join(
            materialize(exact_matches.unionByName(fuzzy_matches)), "key_digest", "left"
        )
        .drop("key_digest")
    )


def _with_patterns(keys: DataFrame) -> DataFrame:
    return (
        keys.repartition(get_task_count(keys.sparkSession), "title_key")
        .selectExpr("*", "md5(title_key) AS key_digest")
        .selectExpr("*", "explode(array(0, 1)) AS width")
        .selectExpr("*", "explode(sequence(0, length(title_key) - width)) AS place")
        .selectExpr("*", f"{_PATTERN} AS pattern")
        .drop("title_key", "width", "place")
    )


class Source(NamedTuple):
    """A dataset of valid ratings and one title per movie, with ids that are local to the source."""

    name: str
    ratings: DataFrame
    titles: DataFrame


def pool_sources(primary: Source, others: Sequence[Source]) -> Source:
    """Merge several sources into one, converting every id to a struct of ``source`` and ``id``.

    A movie whose title matches one in ``primary`` takes that movie's id. All other movies, and all users,
    remain distinct, namespaced by their source name.
    """
    primary_titles = materialize(primary.titles)
    ratings = [
        _qualify_ratings(primary.ratings, primary, _qualify_id(primary, "movie_id"))
    ]
    titles = [primary_titles.withColumn("movie_id", _qualify_id(primary, "movie_id"))]
    for source in others:
        matches = materialize(
            match_titles(source.titles, primary_titles).filter("matched_id IS NOT NULL")
        )
        qualified_id = _qualify_id(source, "movie_id")
        resolved_id = F.when(F.isnull("matched_id"), qualified_id).otherwise(
            _qualify_id(primary, "matched_id")
        )
        ratings.append(
            _qualify_ratings(
                source.ratings.join(matches, "movie_id", "left"), source, resolved_id
            )
        )
        titles.append(
            source.titles.join(matches, "movie_id", "left_anti").withColumn(
                "movie_id", qualified_id
            )
        )
    return Source(
        "pooled",
        reduce(DataFrame.unionByName, ratings),
        reduce(DataFrame.unionByName, titles),
    )


def _qualify_id(source: Source, id_column: str) -> Column:
    return F.struct(F.lit(source.name).alias("source"), F.col(id_column).alias("id"))


def _qualify_ratings(ratings: DataFrame, source: Source, movie_id: Column) -> DataFrame:
    return ratings.select(
        _qualify_id(source, "user_id").alias("user_id"),
        movie_id.alias("movie_id"),
        "rating",
    )
