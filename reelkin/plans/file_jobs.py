"""File-based batch jobs. Each returns its result rows and fails if the output path already exists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.histories import Histories, user_histories
from reelkin.operators.neighbours import is_confident, rank_titles, similar_items
from reelkin.operators.similarity import item_similarities
from reelkin.scratch import materialize, write_table
from reelkin.sources.datasets import (
    read_dataset,
    read_histories,
    store_histories,
    store_similarities,
)
from reelkin.sources.filesystem import require_absent
from reelkin.sources.intake import Intake
from reelkin.sources.neighbour_files import FILE_COUNT, write_neighbours
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds

log = logging.getLogger(__name__)


def load_ratings(
    spark: SparkSession, ratings_path: str, output_path: str, reader: Intake
) -> DataFrame:
    """Load rating files into a typed Parquet table."""
    require_absent(spark, output_path)
    return write_table(reader.ratings(spark, ratings_path), output_path)


def load_catalog(
    spark: SparkSession, catalog_path: str, output_path: str, reader: Intake
) -> DataFrame:
    """Load a catalog file into a Parquet table with one title per movie."""
    require_absent(spark, output_path)
    return write_table(reader.titles(spark, catalog_path), output_path)


def publish_similar_titles(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_path: str,
    reader: Intake,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    num_files: int = FILE_COUNT,
) -> DataFrame:
    """Run the full pipeline: read rating and catalog files and write each title's most similar titles as text."""
    require_absent(spark, output_path)
    titles = reader.titles(spark, catalog_path)
    neighbours = materialize(
        similar_items(reader.ratings(spark, ratings_path), titles, thresholds)
    )
    write_neighbours(neighbours, output_path, num_files)
    return neighbours


def build_histories(
    spark: SparkSession, ratings_path: str, output_path: str, reader: Intake
) -> Histories:
    """Run stage 1 only: read rating files and write user histories."""
    require_absent(spark, output_path)
    return store_histories(
        user_histories(reader.ratings(spark, ratings_path)), output_path
    )


def build_similarities(
    spark: SparkSession,
    histories_path: str,
    output_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run stage 2 only: read stored user histories and write similar pairs."""
    require_absent(spark, output_path)
    ratings = read_histories(spark, histories_path).ratings()
    return store_similarities(item_similarities(ratings, thresholds), output_path)


def publish_ranking(
    spark: SparkSession,
    similarities_path: str,
    catalog_path: str,
    output_path: str,
    reader: Intake,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    num_files: int = FILE_COUNT,
) -> DataFrame:
    """Run stage 3 only: read stored similarities and a catalog file and publish the ranking as text files.

    Return every ranked pair, with a ``published`` flag marking those that were written.
    """
    require_absent(spark, output_path)
    similarities = read_dataset(spark, similarities_path)
    titles = reader.titles(spark, catalog_path)
    log.info("the catalog holds %d movies", titles.count())
    ranked = rank_titles(similarities, titles, thresholds).withColumn(
        "published", is_confident(thresholds)
    )
    ranked = materialize(ranked)
    write_neighbours(ranked.filter("published"), output_path, num_files)
    return ranked
