"""Similarities per calendar year, stored so that each year can be backfilled independently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.measures import similar_pairs_by_year, with_previous_score
from reelkin.scratch import materialize
from reelkin.sources.store import Store
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds

_TABLE_PREFIX = "year_"
_SCHEMA = (
    "rated_year int, movie_a bigint, movie_b bigint, score double, co_ratings bigint"
)


def backfill_years(
    store: Store,
    ratings: DataFrame,
    years: Sequence[int] | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Overwrite the stored similarities for ``years`` (all years by default), writing one table per year.

    A year that no longer has any similar pairs is overwritten with an empty table.
    """
    if years is not None:
        ratings = ratings.filter(F.year("rated_at").isin(*years))
    pairs = materialize(
        similar_pairs_by_year(ratings, thresholds).sortWithinPartitions("rated_year")
    )
    if years is None:
        years_with_pairs = pairs.agg(F.collect_set("rated_year")).first()[0]
        years = sorted({*years_with_pairs, *_list_stored_years(store)})
    with store.commit(f"years {list(years)}") as commit:
        for year in years:
            commit.replace(
                f"{_TABLE_PREFIX}{year}", pairs.filter(F.col("rated_year") == year)
            )


def read_years(store: Store) -> DataFrame:
    """Read all stored years. ``previous_score`` is computed at read time, so a backfill cannot make it stale."""
    tables = [
        store.read(f"{_TABLE_PREFIX}{year}") for year in _list_stored_years(store)
    ]
    if not tables:
        tables = [store.spark.createDataFrame([], _SCHEMA)]
    return with_previous_score(reduce(DataFrame.unionByName, tables))


def _list_stored_years(store: Store) -> list[int]:
    return [
        int(name.removeprefix(_TABLE_PREFIX))
        for name in store.table_labels()
        if name.startswith(_TABLE_PREFIX)
    ]
