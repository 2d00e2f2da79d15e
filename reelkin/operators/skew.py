"""Skew-tolerant ranking, row numbering and lookups that stay parallel in the presence of hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.scratch import materialize

# Maximum number of rows per key that a single task should sort or collect.
SLICE_ROWS = 250_000

# Expected number of sampled rows for a key of that size.
_SAMPLES_PER_SLICE = 50


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, ordered by ``order_by``, with a 1-based ``rank`` column.

    Spark plans this as a group limit on both sides of the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a task shuffles at most ``k`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a potentially skewed join. Its first column must be the join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    The join would otherwise reuse the aggregate's output partitioning, which prevents the split. Recomputing the key
    hides that partitioning, and costs nothing if the DataFrame is broadcast. Stored tables need no preparation.
    """
    key = agg_df.columns[0]
    return agg_df.withColumn(key, F.expr(f"greatest({key}, {key})"))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_threshold: int,
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Materialize the keys with more than ``row_threshold`` rows, with their ``key_rows`` count and ``agg_exprs``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("key_rows"), *agg_exprs)
    return materialize(key_counts.filter(F.col("key_rows") > row_threshold))


def aggregate_clustered(
    df: DataFrame,
    key: str,
    member_col: str,
    agg_exprs: Sequence[Column],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute ``agg_exprs`` per ``key`` and ``member_col``, clustering the output by key for better compression.

    Intended for groups that mostly have one row and so gain nothing from map-side aggregation. A sample is
    used to choose the partition count and detect hot keys, which go through a regular aggregation.
    """
    fraction = min(_SAMPLES_PER_SLICE / slice_rows, 1.0)
    key_hash = F.xxhash64(key)
    sample_counts = (
        df.select(key_hash.alias("hashed"))
        .sample(fraction, seed=0)
        .groupBy("hashed")
        .count()
    )
    hash_if_hot = F.when(F.col("count") > fraction * slice_rows, F.col("hashed"))
    sample_size, hot_hashes = sample_counts.agg(
        F.sum("count"), F.collect_list(hash_if_hot)
    ).first()
    num_partitions = math.ceil((sample_size or 0) / fraction / (4 * slice_rows))
    regular_df = df.filter(~key_hash.isin(hot_hashes))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    regular_df = (
        regular_df.repartition(num_partitions, key)
        if num_partitions > num_cores
        else regular_df.repartition(key)
    )
    agg_df = (
        regular_df.groupBy(key, member_col)
        .agg(*agg_exprs)
        .sortWithinPartitions(key, member_col)
    )
    return (
        agg_df.union(
            df.filter(key_hash.isin(hot_hashes))
            .groupBy(key, member_col)
            .agg(*agg_exprs)
        )
        if hot_hashes
        else agg_df
    )


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a ``slice`` column that splits each hot key into ranges of about ``slice_rows`` rows.

    A hot key's slice numbers are positive, consecutive and increase with ``order_by``; all other keys get slice 0.
    Keys must not be null. Range boundaries come from a sample, so the slice assignment is materialized before
    anything depends on it.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys, slice_rows)
    hot_row_count = hot_keys.agg(F.sum("key_rows")).first()[0]
    if not hot_row_count:
        return df.withColumn("slice", F.lit(0))
    # The row id breaks ties so that a range boundary can fall between identical rows.
    hot_df = df.join(hot_keys, keys, "left_semi").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    sliced_df = (
        materialize(hot_df)
        .repartitionByRange(
            math.ceil(hot_row_count / slice_rows), *keys, *order_by, "row_id"
        )
        .select(*df.columns, (F.spark_partition_id() + 1).alias("slice"))
    )
    return (
        df.join(hot_keys, keys, "left_anti")
        .withColumn("slice", F.lit(0))
        .unionByName(materialize(sliced_df))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key, ordered by ``order_by``.

    If a ``weight`` column is given, ``position`` is the cumulative weight up to and including the row.
    """
    return with_running_totals(
        df,
        keys,
        order_by,
        {"position": F.col(weight) if weight else F.lit(1)},
        slice_rows,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    increments: Mapping[str, Column],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add an inclusive running total per key for each of the named ``increments``, ordered by ``order_by``.

    Each slice is summed independently and then offset by the totals of the preceding slices.
    ``df`` is read more than once, so pass a stored or materialized DataFrame.
    """
    sliced_df = slice_hot_keys(df, keys, order_by, slice_rows)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced_df.filter("slice > 0")
        .groupBy(*keys, "slice")
        .agg(*(F.sum(increment).alias(name) for name, increment in increments.items()))
        .select(
            *keys,
            "slice",
            *(
                F.sum(name).over(preceding_slices).alias(f"{name}_shift")
                for name in increments
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumns(
            {
                name: F.sum(increment).over(running_window)
                for name, increment in increments.items()
            }
        )
        .join(offsets, [*keys, "slice"], "left")
        .select(
            *df.columns,
            *(
                F.expr(f"{name} + coalesce({name}_shift, 0) AS {name}")
                for name in increments
            ),
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Like :func:`with_row_number`, but over all rows. Slices are range partitions, so there are few of them."""
    increment = F.col(weight) if weight else F.lit(1)
    sliced_df = materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    slice_totals = dict(sliced_df.groupBy("slice").agg(F.sum(increment)).collect())
    offsets = accumulate(
        (
            slice_totals.get(slice_id, 0)
            for slice_id in range(max(slice_totals, default=0))
        ),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})[slice]")
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.select(
        *df.columns, (offset + F.sum(increment).over(running_window)).alias("position")
    )


def replicate_rows(
    df: DataFrame, count_col: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies in ``copy_no``. Large counts are split across tasks."""
    return (
        df.selectExpr(
            "*", f"explode(sequence(1L, {count_col}, {slice_rows}L)) AS first_no"
        )
        .hint("rebalance")
        .selectExpr(
            "*",
            f"explode(sequence(first_no, least(first_no + {slice_rows - 1}, {count_col}))) AS copy_no",
        )
        .drop(count_col, "first_no")
    )
