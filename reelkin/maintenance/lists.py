"""Incremental updates to the published neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelkin.operators.graph import LINK
from reelkin.sources.store import Commit

LISTS = "neighbour_lists"
LAST_CHANGES = "last_changes"


def publish_lists(commit: Commit, lists: DataFrame) -> None:
    """Sync the stored ranks with ``lists`` and save the change set for downstream consumers.

    Each change records a neighbour that was ``added``, ``dropped`` or ``moved``, with its old and new rank.
    """
    ranks = lists.select(*LINK, "rank")
    change_type = "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped' ELSE 'moved' END"
    changes = commit.replace(
        LAST_CHANGES,
        commit.read(LISTS, like=ranks)
        .toDF(*LINK, "old_rank")
        .join(ranks.toDF(*LINK, "new_rank"), LINK, "full")
        .filter("old_rank IS DISTINCT FROM new_rank")
        .selectExpr(*LINK, f"{change_type} AS change_type", "old_rank", "new_rank"),
    )
    commit.merge(
        LISTS,
        LINK,
        changes.selectExpr(*LINK, "new_rank AS rank", "new_rank IS NULL AS deleted"),
    )
