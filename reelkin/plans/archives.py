"""Queries over the archived text files, including file-based jobs and cross-source comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.audits import count_line_outcomes
from reelkin.operators.histories import Histories
from reelkin.operators.matching import Source, match_titles, pool_sources
from reelkin.operators.neighbours import similar_items
from reelkin.operators.ratings import RATING_FIELDS
from reelkin.operators.trust import compare_sources
from reelkin.plans import file_jobs
from reelkin.scratch import materialize, new_scratch_path
from reelkin.sources.archive import COLON_ARCHIVE, TAB_ARCHIVE, Archive
from reelkin.sources.intake import Intake
from reelkin.sources.text_files import (
    get_valid_ratings,
    get_latest_titles,
    read_catalog,
    read_ratings,
)


def similar_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's most similar titles from the ``::`` files and publish them as text files."""
    return _publish(spark, data_dir, COLON_ARCHIVE)


def similar_titles_tab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's most similar titles from the tab and pipe files and publish them as text files."""
    return _publish(spark, data_dir, TAB_ARCHIVE)


def user_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one history per user from the ``::`` rating files and return the stored entries."""
    return _build_histories(
        spark, data_dir, new_scratch_path(spark, "histories")
    ).listing()


def pair_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user histories from the ``::`` rating files, then compute and write similar pairs."""
    return _build_similarities(spark, data_dir, new_scratch_path(spark, "similarities"))


def title_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and publish similarities from the ``::`` files, returning both published and unpublished rows."""
    similarities_path = new_scratch_path(spark, "similarities")
    _build_similarities(spark, data_dir, similarities_path)
    catalog_path = COLON_ARCHIVE.unpack_catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "lists")
    reader = _build_intake(spark, COLON_ARCHIVE)
    return file_jobs.publish_ranking(
        spark, similarities_path, catalog_path, output_path, reader
    )


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``::`` rating files into a typed table, quarantining malformed lines."""
    return _load_ratings(spark, data_dir, COLON_ARCHIVE)


def load_rating_tab_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab-separated rating files into a typed table, quarantining malformed lines."""
    return _load_ratings(spark, data_dir, TAB_ARCHIVE)


def load_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``::`` catalog into a table of titles, quarantining malformed lines."""
    return _load_catalog(spark, data_dir, COLON_ARCHIVE)


def load_movie_pipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-separated catalog into a table of titles, quarantining malformed lines."""
    return _load_catalog(spark, data_dir, TAB_ARCHIVE)


def read_ratings_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user, movie and rating directly from the ``::`` rating files, without a staging table."""
    path = COLON_ARCHIVE.unpack_ratings(spark, data_dir)
    return read_ratings(spark, path, COLON_ARCHIVE.file_format).select(*RATING_FIELDS)


def read_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user, movie and rating directly from the tab-separated files, without a staging table."""
    path = TAB_ARCHIVE.unpack_ratings(spark, data_dir)
    return read_ratings(spark, path, TAB_ARCHIVE.file_format).select(*RATING_FIELDS)


def read_items_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one title per movie directly from the ``::`` catalog, without a staging table."""
    return read_catalog(
        spark, COLON_ARCHIVE.unpack_catalog(spark, data_dir), COLON_ARCHIVE.file_format
    )


def read_items_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one title per movie directly from the pipe-separated catalog, without a staging table."""
    return read_catalog(
        spark, TAB_ARCHIVE.unpack_catalog(spark, data_dir), TAB_ARCHIVE.file_format
    )


def rating_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines that are valid, skipped, or would fail in strict mode, per rating file in both formats."""
    colon_counts, tab_counts = (
        count_line_outcomes(archive.rating_lines(spark, data_dir)).select(
            F.lit(archive.file_format.name).alias("file_format"), "*"
        )
        for archive in (COLON_ARCHIVE, TAB_ARCHIVE)
    )
    return colon_counts.unionByName(tab_counts)


def match_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each movie in the pipe-separated catalog to the ``::`` catalog by title."""
    return match_titles(
        _read_source(spark, data_dir, TAB_ARCHIVE).titles,
        _read_source(spark, data_dir, COLON_ARCHIVE).titles,
    )


def pooled_source_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similar titles over the union of both sources' ratings, increasing support for shared movies.

    A movie uses its ``::`` ID if its title has a match in that catalog. ``source_a`` and ``source_b``
    identify the source of each movie ID.
    """
    pooled = pool_sources(
        _read_source(spark, data_dir, COLON_ARCHIVE),
        [_read_source(spark, data_dir, TAB_ARCHIVE)],
    )
    return similar_items(materialize(pooled.ratings), pooled.titles).selectExpr(
        "movie_a.source AS source_a",
        "movie_a.id AS movie_a",
        "movie_b.source AS source_b",
        "movie_b.id AS movie_b",
        "* EXCEPT (movie_a, movie_b)",
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the two sources agree on which movies are similar, as a check before pooling them."""
    return compare_sources(
        _read_source(spark, data_dir, COLON_ARCHIVE),
        _read_source(spark, data_dir, TAB_ARCHIVE),
    )


def _build_intake(spark: SparkSession, archive: Archive) -> Intake:
    return Intake(new_scratch_path(spark, "quarantine"), archive.file_format)


def _read_source(spark: SparkSession, data_dir: str, archive: Archive) -> Source:
    ratings = get_valid_ratings(archive.rating_lines(spark, data_dir))
    return Source(
        archive.file_format.name,
        ratings,
        get_latest_titles(archive.catalog_lines(spark, data_dir)),
    )


def _publish(spark: SparkSession, data_dir: str, archive: Archive) -> DataFrame:
    ratings_path = archive.unpack_ratings(spark, data_dir)
    catalog_path = archive.unpack_catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "lists")
    reader = _build_intake(spark, archive)
    return file_jobs.publish_similar_titles(
        spark, ratings_path, catalog_path, output_path, reader
    )


def _load_ratings(spark: SparkSession, data_dir: str, archive: Archive) -> DataFrame:
    path = archive.unpack_ratings(spark, data_dir)
    return file_jobs.load_ratings(
        spark, path, new_scratch_path(spark, "ratings"), _build_intake(spark, archive)
    )


def _load_catalog(spark: SparkSession, data_dir: str, archive: Archive) -> DataFrame:
    path = archive.unpack_catalog(spark, data_dir)
    return file_jobs.load_catalog(
        spark, path, new_scratch_path(spark, "catalog"), _build_intake(spark, archive)
    )


def _build_histories(spark: SparkSession, data_dir: str, output_path: str) -> Histories:
    ratings_path = COLON_ARCHIVE.unpack_ratings(spark, data_dir)
    return file_jobs.build_histories(
        spark, ratings_path, output_path, _build_intake(spark, COLON_ARCHIVE)
    )


def _build_similarities(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    histories_path = new_scratch_path(spark, "histories")
    _build_histories(spark, data_dir, histories_path)
    return file_jobs.build_similarities(spark, histories_path, output_path)
