"""Split input into batches (deliveries) and apply each to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.scratch import scratch_scope
from reelkin.sources.store import Commit, Store

DELIVERY_COUNT = 3

# Applies a delivery's rows to a store's tables. Batch and streaming jobs share the same handlers.
BatchHandler = Callable[[Commit, DataFrame], object]


class Delivery(NamedTuple):
    """A batch of input rows. The label is the idempotency key used to detect replays.

    Strictly ordered deliveries can share a label and increment ``sequence_no`` instead.
    """

    label: str
    rows: DataFrame
    sequence_no: int = 0


def apply_once(store: Store, delivery: Delivery, handler: BatchHandler) -> None:
    """Run ``handler`` on a delivery in a single commit, unless the delivery has already been applied."""
    if store.has_applied(delivery.label, delivery.sequence_no):
        return
    with scratch_scope(store.spark), store.commit(
        delivery.label, delivery.sequence_no
    ) as commit:
        handler(commit, delivery.rows)
    store.remove_superseded()


def split_by_load_date(
    df: DataFrame, count: int = DELIVERY_COUNT
) -> Iterator[Delivery]:
    """Split ``df`` into at most ``count`` equal-width ``loaded_on`` ranges, in ascending order."""
    for start, end in _compute_ranges(df, "unix_date(loaded_on)", count):
        batch_df = df.filter(
            f"loaded_on BETWEEN date_from_unix_date({start}) AND date_from_unix_date({end})"
        )
        yield Delivery(f"days {start} to {end}", batch_df)


def split_by_line_number(
    lines_df: DataFrame, count: int = DELIVERY_COUNT
) -> Iterator[Delivery]:
    """Split archived lines into at most ``count`` equal-width ``line_no`` ranges, in ascending order."""
    for start, end in _compute_ranges(lines_df, "line_no", count):
        yield Delivery(
            f"lines {start} to {end}",
            lines_df.filter(f"line_no BETWEEN {start} AND {end}"),
        )


def _compute_ranges(
    df: DataFrame, split_expr: str, count: int
) -> list[tuple[int, int]]:
    """Return at most ``count`` inclusive ranges covering the values of ``split_expr``.

    Empty input still produces one range, so that downstream tables are created.
    """
    min_value, max_value = df.selectExpr(
        f"coalesce(min({split_expr}), 0)", f"coalesce(max({split_expr}), 0)"
    ).first()
    width = (max_value - min_value) // count + 1
    return [
        (start, min(start + width - 1, max_value))
        for start in range(min_value, max_value + 1, width)
    ]
