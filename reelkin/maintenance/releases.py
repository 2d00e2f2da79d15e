"""Versioned, atomic releases of the published lists, using the write-audit-publish pattern.

A rebuild can succeed and still produce bad data, for example if a delivery is missing or catalog titles changed.
Each run is therefore staged and validated against the live release. Publishing or rolling back is a single commit
that copies no rows. All state is persisted in the store, so any later process can resume.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.sources.store import Store

LIVE = "live"
VERDICTS = "verdicts"

MAX_LOST_SHARE = 0.1

_VERDICT_SCHEMA = "run_no int, line_count bigint, title_count bigint, lost_titles bigint, released boolean, compared_with int"


class ValidationResult(NamedTuple):
    """The outcome of validating a run. ``compared_with`` is the run that was live at the time, or None."""

    run_no: int
    line_count: int
    title_count: int
    lost_titles: int
    released: bool
    compared_with: int | None


@dataclass(frozen=True)
class ReleaseManager:
    """Manages the runs in a store. Each output row has both titles, ``score``, ``co_ratings`` and ``rank``."""

    store: Store

    def live(self) -> DataFrame:
        """Return a consistent snapshot of the live release, unaffected by concurrent publishes."""
        return self.store.read(LIVE)

    def live_run(self) -> int | None:
        """Return the live run number, or None if nothing has been released."""
        label = self.store.table_labels().get(LIVE)
        return int(label.rpartition(" ")[2]) if label else None

    def lines(self, run_no: int) -> DataFrame:
        """Return a run's rows, whether or not it was released."""
        return self.store.read(f"lines_{run_no}")

    def lost_titles(self, run_no: int) -> DataFrame:
        """Return the ``title_a`` values that were live at validation time but are missing from the run."""
        return self.store.read(f"lost_titles_{run_no}")

    def verdict(self, run_no: int) -> ValidationResult:
        """Return the stored result for a run that has already been validated."""
        return ValidationResult(
            *self.store.read(VERDICTS).filter(f"run_no = {run_no:d}").first()
        )

    def submit(
        self, run_no: int, lines: DataFrame, max_lost_share: float = MAX_LOST_SHARE
    ) -> ValidationResult:
        """Stage a run, and release it if it is non-empty and loses at most ``max_lost_share`` of the live titles.

        Idempotent: resubmitting a run number resumes an interrupted job and is otherwise a no-op.
        """
        if not self.store.has_applied(staging_label := f"stage {run_no}"):
            with self.store.commit(staging_label) as commit:
                commit.replace(
                    f"lines_{run_no}",
                    lines.select("title_a", "title_b", "score", "co_ratings", "rank"),
                )
        if not self.store.has_applied(validation_label := f"judge {run_no}"):
            self._judge(run_no, validation_label, Fraction(str(max_lost_share)))
        return self.verdict(run_no)

    def roll_back(self) -> int:
        """Restore the release that the live one replaced and return its run number."""
        live_run = self.live_run()
        if (
            live_run is None
            or (previous := self.verdict(live_run).compared_with) is None
        ):
            raise FileNotFoundError(
                f"no earlier release to go back to in {self.store.path}"
            )
        with self.store.commit(f"roll back to {previous}") as commit:
            commit.alias(LIVE, f"lines_{previous}")
        return previous

    def _judge(self, run_no: int, label: str, max_lost_share: Fraction) -> None:
        lines = self.lines(run_no)
        live_run = self.live_run()
        live_titles = (
            (lines.limit(0) if live_run is None else self.live())
            .select("title_a")
            .distinct()
        )
        line_count, title_count = lines.selectExpr(
            "count(*)", "count(DISTINCT title_a)"
        ).first()
        with self.store.commit(label) as commit:
            lost_count = commit.replace(
                f"lost_titles_{run_no}", live_titles.join(lines, "title_a", "left_anti")
            ).count()
            released = (
                line_count > 0 and lost_count <= max_lost_share * live_titles.count()
            )
            result = ValidationResult(
                run_no, line_count, title_count, lost_count, released, live_run
            )
            commit.append(
                VERDICTS,
                self.store.spark.createDataFrame([result], _VERDICT_SCHEMA).coalesce(1),
            )
            if released:
                commit.alias(LIVE, f"lines_{run_no}")
