"""Sorted per-user rating histories.

One user may account for a third of all ratings, which would not fit in a single record. Regardless of length, a
history is therefore stored as one user record plus one row per entry, keyed by user and position.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.operators.ratings import RATING_FIELDS, history_lengths
from reelkin.operators.skew import SLICE_ROWS, prepare_for_skew_join, with_row_number


class Histories(NamedTuple):
    """Rating histories as two tables: ``users`` with ``history_length``, and ``entries`` with 1-based ``entry_pos``."""

    users: DataFrame
    entries: DataFrame

    def ratings(self) -> DataFrame:
        """Return one row per rating in the histories."""
        return self.entries.select(*RATING_FIELDS)

    def listing(self) -> DataFrame:
        """Return every entry joined with its user's ``history_length``."""
        lengths = prepare_for_skew_join(
            self.users.selectExpr("user_id", "int(history_length) AS history_length")
        )
        return self.entries.join(lengths, "user_id")


def user_histories(ratings: DataFrame, slice_rows: int = SLICE_ROWS) -> Histories:
    """Build each user's history, ordered by movie and rating, keeping duplicates. Expects a materialized DataFrame."""
    entries = with_row_number(
        ratings.select(*RATING_FIELDS),
        ["user_id"],
        ["movie_id", "rating"],
        slice_rows=slice_rows,
    )
    entries = entries.selectExpr(
        "user_id", "int(position) AS entry_pos", "movie_id", "rating"
    )
    return Histories(history_lengths(ratings), entries)
