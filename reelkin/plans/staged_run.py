"""Run the similar-titles job in checkpointed stages to support restarts and reruns."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.operators.histories import Histories, user_histories
from reelkin.operators.neighbours import (
    PUBLISHED_ORDER,
    filter_confident,
    preview_neighbours,
    rank_titles,
)
from reelkin.operators.similarity import item_similarities
from reelkin.operators.skew import with_global_row_number
from reelkin.scratch import scratch_scope
from reelkin.sources.neighbour_files import format_neighbour_line, write_merged
from reelkin.sources.store import Commit, Store
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds

log = logging.getLogger(__name__)

HISTORIES = "histories"
HISTORY_ENTRIES = "history_entries"
SIMILARITIES = "similarities"
NEIGHBOURS = "neighbours"
EXPORT_LINES = "export_lines"
EXPORT_FILE = "similar_titles.tsv"

# Inputs are loaded lazily, so a restart does not reread the input of a completed stage.
DataFrameLoader = Callable[[], DataFrame]


class Export(NamedTuple):
    """The merged text file's path, its numbered lines, and a preview of the first few lines."""

    path: str
    lines: DataFrame
    preview: list[str]


@dataclass(frozen=True)
class StagedRun:
    """A resumable run over one version of the input, identified by ``run_id``.

    Each stage is one atomic commit to ``store``. Restarting the same run skips stages that already
    completed with the same thresholds. A different ``run_id`` fully overwrites each stage's table,
    and readers see the previous version until the new one is committed.
    """

    store: Store
    run_id: str
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def run(self, ratings: DataFrameLoader, titles: DataFrameLoader) -> DataFrame:
        """Run the pending stages on valid ratings and return the published neighbours."""
        self.store_histories(ratings)
        self.store_similarities()
        self.store_neighbours(titles)
        return self.store.read(NEIGHBOURS)

    def store_histories(self, ratings: DataFrameLoader) -> None:
        """Stage 1: build and store each user's rating history."""

        def build_histories(commit: Commit) -> None:
            for table_name, df in zip(
                (HISTORIES, HISTORY_ENTRIES), user_histories(ratings())
            ):
                commit.replace(table_name, df)

        self._stage(HISTORIES, self.run_id, build_histories)

    def store_similarities(self) -> None:
        """Stage 2: compute and store similar pairs from the stored histories."""

        def build_similarities(commit: Commit) -> None:
            ratings = Histories(
                commit.read(HISTORIES), commit.read(HISTORY_ENTRIES)
            ).ratings()
            commit.replace(SIMILARITIES, item_similarities(ratings, self.thresholds))

        threshold_label = (
            f"above {self.thresholds.support_above} and {self.thresholds.score_above}"
        )
        self._stage(
            SIMILARITIES,
            f"{self._label(HISTORIES)}, {threshold_label}",
            build_similarities,
        )

    def store_neighbours(self, titles: DataFrameLoader) -> None:
        """Stage 3: join titles to the stored similarities, then rank, filter and store the result."""

        def build_neighbours(commit: Commit) -> None:
            ranked = rank_titles(commit.read(SIMILARITIES), titles(), self.thresholds)
            commit.replace(NEIGHBOURS, filter_confident(ranked, self.thresholds))

        self._stage(
            NEIGHBOURS,
            f"{self._label(SIMILARITIES)}, {self.thresholds}",
            build_neighbours,
        )

    def export(self) -> Export:
        """Overwrite the store's single ``EXPORT_FILE`` with the stored neighbours, sorted by title and rank."""
        path = f"{self.store.path}/{EXPORT_FILE}"
        neighbours = self.store.read(NEIGHBOURS).withColumn(
            "line", format_neighbour_line()
        )

        def build_export_lines(commit: Commit) -> None:
            lines = with_global_row_number(neighbours, PUBLISHED_ORDER).selectExpr(
                "position AS line_pos", "line"
            )
            commit.replace(EXPORT_LINES, lines)

        self._stage(EXPORT_LINES, self._label(NEIGHBOURS), build_export_lines)
        write_merged(self.store.read(EXPORT_LINES), path)
        return Export(
            path=path,
            lines=self.store.read(EXPORT_LINES),
            preview=[row.line for row in preview_neighbours(neighbours).collect()],
        )

    def _label(self, table_name: str) -> str:
        """Return the table's commit label. It prefixes downstream labels, so a change invalidates all later stages."""
        labels = self.store.table_labels()
        if table_name not in labels:
            raise FileNotFoundError(
                f"the {table_name} stage has not finished in {self.store.path}"
            )
        return labels[table_name]

    def _stage(
        self, table_name: str, label: str, stage_fn: Callable[[Commit], object]
    ) -> None:
        if self.store.table_labels().get(table_name) == label:
            log.info("reusing the finished %s of run %s", table_name, self.run_id)
            return
        with scratch_scope(self.store.spark), self.store.commit(label) as commit:
            stage_fn(commit)
        self.store.remove_superseded()
