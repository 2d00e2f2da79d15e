"""Build ranked neighbour lists from similar pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.catalog import reorder_title_columns, with_title
from reelkin.operators.pairing import symmetrize_pairs
from reelkin.operators.similarity import item_similarities
from reelkin.operators.skew import top_k
from reelkin.thresholds import LIST_LENGTH, DEFAULT_THRESHOLDS, Thresholds

# Default number of rows in a preview.
PREVIEW_ROWS = 30

# Sort order of published rows. Spark compares strings by their UTF-8 bytes.
PUBLISHED_ORDER = ["title_a", "rank"]


def top_neighbours(
    pairs: DataFrame, n: int = LIST_LENGTH, by: str = "title_a"
) -> DataFrame:
    """Return the top ``n`` pairs per value of ``by``, with their ``rank``. Ties are broken by lower ids.

    When grouping by title, movies with the same title share one list, as do all movies missing from the catalog.
    """
    return top_k(pairs, [by], [F.desc("score"), "movie_b", "movie_a"], n)


def is_confident(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return a predicate for pairs that meet ``min_support`` and, if set, ``min_score``. Both are inclusive."""
    has_min_support = F.col("co_ratings") >= thresholds.min_support
    if thresholds.min_score is None:
        return has_min_support
    return has_min_support & (F.col("score") >= thresholds.min_score)


def filter_confident(
    pairs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Keep the pairs that meet the publication thresholds. If applied after ranking, rank gaps are not filled."""
    return pairs.filter(is_confident(thresholds))


def rank_titles(
    similarities: DataFrame,
    titles: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the top pairs per title of the lower-id movie. The second title is joined to those pairs only."""
    ranked = top_neighbours(
        with_title(similarities, titles, "a"), thresholds.list_length
    )
    return reorder_title_columns(with_title(ranked, titles, "b"))


def similar_items(
    ratings: DataFrame, titles: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each title's published neighbours from valid ratings and one title per movie.

    Lists are truncated before low-support pairs are filtered out, so a list may end up short or
    empty. A movie's list contains only movies with a higher id (or the movie itself, if re-rated).
    """
    ranked = rank_titles(item_similarities(ratings, thresholds), titles, thresholds)
    return filter_confident(ranked, thresholds)


def cluster_neighbours(neighbours: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by title and sort each partition by title and rank."""
    return neighbours.repartition(num_partitions, "title_a").sortWithinPartitions(
        *PUBLISHED_ORDER
    )


def preview_neighbours(neighbours: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows by title and rank, without a full sort."""
    return neighbours.orderBy(*PUBLISHED_ORDER).limit(n)


def neighbour_lists(
    pairs: DataFrame, n: int = LIST_LENGTH, by: Column | str = "score"
) -> DataFrame:
    """Return each movie's top ``n`` neighbours by ``by``, from either side of a pair. Ties are broken by lower id."""
    return top_k(symmetrize_pairs(pairs), ["movie_id"], [F.desc(by), "neighbour_id"], n)
