"""Queries that build a stored table incrementally, batch by batch, and return its final state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.maintenance import lists, similarities, upserts
from reelkin.maintenance.releases import MAX_LOST_SHARE, ReleaseManager
from reelkin.operators.catalog import current_catalog
from reelkin.operators.neighbours import neighbour_lists, similar_items
from reelkin.operators.ratings import current_ratings, valid_ratings
from reelkin.operators.similarity import similar_pairs
from reelkin.plans import inputs
from reelkin.scratch import scratch_scope
from reelkin.sources.deliveries import (
    Delivery,
    BatchHandler,
    apply_once,
    split_by_load_date,
)
from reelkin.sources.store import Store
from reelkin.sources.tables import read_table

LAST_REFRESH = date(2023, 12, 1)
REBUILD_DATES = (date(2023, 7, 1), date(2023, 10, 1))


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into a stored table and return the current rating per user and movie."""
    return _backfill(
        inputs.ratings(spark, data_dir), upserts.merge_current_ratings
    ).read(upserts.CURRENT_RATINGS)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into a stored catalog and return the latest entry per movie."""
    return _backfill(read_table(spark, data_dir, "movies"), upserts.merge_catalog).read(
        upserts.CATALOG
    )


def incremental_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored similarities incrementally with each batch and return the similar pairs."""
    return _backfill(inputs.ratings(spark, data_dir), similarities.add_ratings).read(
        similarities.SIMILARITIES
    )


def apply_rating_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletes of individual ratings and entire user histories, and return the remaining ratings."""
    store = _load_and_remove(
        spark, data_dir, upserts.append_ratings, upserts.erase_ratings
    )
    return store.read(upserts.RATINGS)


def similarities_after_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored similarities after retracting deleted ratings."""
    store = _load_and_remove(
        spark, data_dir, similarities.add_ratings, similarities.withdraw_ratings
    )
    return store.read(similarities.SIMILARITIES)


def neighbour_list_changes(
    spark: SparkSession, data_dir: str, last_refresh: date = LAST_REFRESH
) -> DataFrame:
    """Diff the refreshed neighbour lists against those published from batches loaded before ``last_refresh``."""
    ratings = inputs.ratings(spark, data_dir)
    store = inputs.store(spark)
    snapshots = {
        f"before {last_refresh}": ratings.filter(F.col("loaded_on") < last_refresh),
        "all": ratings,
    }
    for label, snapshot in snapshots.items():
        neighbours = neighbour_lists(similar_pairs(current_ratings(snapshot)))
        apply_once(store, Delivery(label, neighbours), lists.publish_lists)
    return store.read(lists.LAST_CHANGES)


def gated_release_job(
    spark: SparkSession, data_dir: str, max_lost_share: float = MAX_LOST_SHARE
) -> DataFrame:
    """Rebuild the lists at two cutoff dates and on all data, release builds that pass validation, and report on all three."""
    release_manager = ReleaseManager(inputs.store(spark))
    report_rows = []
    for run_no, as_of_filter in enumerate(
        [*(F.col("loaded_on") < cutoff for cutoff in REBUILD_DATES), F.lit(True)], 1
    ):
        ratings, movies = (
            read_table(spark, data_dir, name).filter(as_of_filter)
            for name in ("ratings", "movies")
        )
        with scratch_scope(spark):
            neighbours = similar_items(valid_ratings(ratings), current_catalog(movies))
            *metrics, _ = release_manager.submit(run_no, neighbours, max_lost_share)
        live_co_ratings = (
            0
            if release_manager.live_run() is None
            else release_manager.live().agg(F.sum("co_ratings")).first()[0]
        )
        report_rows.append((*metrics, live_co_ratings))
    counts_ddl = "line_count bigint, title_count bigint, lost_titles bigint"
    return spark.createDataFrame(
        report_rows,
        f"run_no int, {counts_ddl}, released boolean, live_co_ratings bigint",
    )


def _backfill(source_df: DataFrame, handler: BatchHandler) -> Store:
    store = inputs.store(source_df.sparkSession)
    for batch in split_by_load_date(source_df):
        apply_once(store, batch, handler)
    return store


def _load_and_remove(
    spark: SparkSession, data_dir: str, load: BatchHandler, remove: BatchHandler
) -> Store:
    store = inputs.store(spark)
    apply_once(store, Delivery("ratings", inputs.ratings(spark, data_dir)), load)
    apply_once(
        store,
        Delivery("removals", read_table(spark, data_dir, "rating_removals")),
        remove,
    )
    return store
