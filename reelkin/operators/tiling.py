"""Generate the pairs of entries within each group in bounded-size tiles, regardless of group size.

A group with at most ``block_size`` entries is a single tile. A larger group is hashed into blocks of
about that size, and each pair of blocks that must be joined becomes its own tile. Tiles are
distributed across the cluster, so no single row or task has to hold an entire group.

Each entry has a tier, which lets callers exclude pairs they do not need. Tiles for the excluded
tier combinations are never built:

    =======  ======  =======  =======
    paired   ACTIVE  GUARDED  PASSIVE
    =======  ======  =======  =======
    ACTIVE   yes     yes      yes
    GUARDED  yes     yes      no
    PASSIVE  yes     no       no
    =======  ======  =======  =======
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelkin.operators.skew import prepare_for_skew_join
from reelkin.scratch import materialize
from reelkin.session import get_task_count

BLOCK = 512
PASSIVE, GUARDED, ACTIVE = 0, 1, 2
TIER_JOIN_CONDITION = f"a.tier + b.tier >= {ACTIVE}"

# Limits for an automatically chosen block size: its maximum, and the budget of extra pairs per entry.
MAX_BLOCK = 16 * BLOCK
_PAIRS_PER_ENTRY = 64

_ACTIVES = f"count_if(tier = {ACTIVE})"
_GUARDS = f"count_if(tier = {GUARDED})"
_GROUP_PAIRS = f"{_ACTIVES} * (count(*) - ({_ACTIVES} + 1) / 2) + {_GUARDS} * (({_GUARDS} - 1) / 2) AS pairs"


def tiled_pairs(
    entries: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    block_size: int = BLOCK,
) -> DataFrame:
    """Return one row per pair of entries in a group with different ``member_col`` values and compatible tiers.

    The result has the group columns and two structs with the entries' other columns: ``a`` for the
    lower member and ``b`` for the higher. Without a ``tier`` column every entry is active.
    ``entries`` is read several times, so pass a stored or materialized DataFrame.
    """
    return GroupedEntries.by_size(entries, group_cols, block_size).pairs(member_col)


def choose_block_size(entries: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the size up to which all groups can be expanded into pairs at a cost linear in the entry count."""
    return _max_block_within_budget(
        _group_size_histogram(
            _sizes(entries.withColumn("tier", F.lit(ACTIVE)), group_cols)
        )
    )


def _sizes(
    entries: DataFrame, group_cols: Sequence[str], agg_exprs: Sequence[Column] = ()
) -> DataFrame:
    return entries.groupBy(*group_cols).agg(
        F.expr("count(*) AS key_rows"), F.expr(_GROUP_PAIRS), *agg_exprs
    )


def _group_size_histogram(group_sizes: DataFrame, block_size: int = BLOCK) -> list[Row]:
    """Bucket groups into size bands, with boundaries at powers of two and at ``block_size``.

    Each band has its maximum group size (``longest``) and its total ``entries`` and ``pairs``.
    """
    agg_exprs = map(
        F.expr,
        ["max(key_rows) AS longest", "sum(key_rows) AS entries", "sum(pairs) AS pairs"],
    )
    return (
        group_sizes.groupBy(
            F.expr("length(bin(key_rows - 1))"), F.col("key_rows") > block_size
        )
        .agg(*agg_exprs)
        .collect()
    )


def _max_block_within_budget(bands: list[Row]) -> int:
    block_size, pair_budget = MAX_BLOCK, _PAIRS_PER_ENTRY * sum(
        band.entries for band in bands
    )
    while (
        sum(band.pairs for band in bands if BLOCK < band.longest <= block_size)
        > pair_budget
    ):
        block_size //= 2
    return block_size


@dataclass(frozen=True)
class GroupedEntries:
    """Entries split into ``small`` groups, which fit in one block, and ``large`` groups, if there are any.

    Each entry in ``large`` has its group size in ``key_rows``. Callers may reassign the tiers of those
    entries before generating pairs. ``small_bands`` and ``large_bands`` hold the group size histogram.
    """

    group: list[str]
    block: int
    small: DataFrame
    large: DataFrame | None
    small_bands: list[Row]
    large_bands: list[Row]

    @classmethod
    def by_size(
        cls,
        entries: DataFrame,
        group_cols: Sequence[str],
        block_size: int | None = BLOCK,
        agg_exprs: Sequence[Column] = (),
    ) -> GroupedEntries:
        """Split entries by group size. Entries of large groups also get the per-group aggregates in ``agg_exprs``.

        If ``block_size`` is None, it is chosen as in :func:`choose_block_size`.
        """
        group_cols = list(group_cols)
        if "tier" not in entries.columns:
            entries = entries.withColumn("tier", F.lit(ACTIVE))
        group_sizes = _sizes(entries, group_cols, agg_exprs)
        bands = _group_size_histogram(group_sizes, block_size or BLOCK)
        block_size = block_size or _max_block_within_budget(bands)
        small_bands = [band for band in bands if band.longest <= block_size]
        large_bands = [band for band in bands if band.longest > block_size]
        if not large_bands:
            return cls(group_cols, block_size, entries, None, small_bands, [])
        group_sizes = materialize(
            group_sizes.filter(F.col("key_rows") > block_size).drop("pairs")
        )
        small_df = entries.join(group_sizes, group_cols, "left_anti")
        large_df = entries.join(group_sizes, group_cols)
        return cls(group_cols, block_size, small_df, large_df, small_bands, large_bands)

    @property
    def entry_count(self) -> int:
        """Total number of entries across all groups."""
        return sum(band.entries for band in self.small_bands + self.large_bands)

    @property
    def pair_count(self) -> float:
        """Upper bound on the number of rows returned by :meth:`pairs`."""
        return sum(band.pairs for band in self.small_bands + self.large_bands)

    def copies(self, num_partitions: int) -> float:
        """Estimate the replicated entry count when each partition of members also receives its subsequent partners."""
        return self.entry_count + sum(
            min(
                band.pairs,
                max(band.entries / 2, band.pairs / self.block) * num_partitions,
            )
            for band in self.small_bands + self.large_bands
        )

    def with_large(self, large_df: DataFrame) -> GroupedEntries:
        """Return a copy that uses ``large_df``, a stored version of the large entries with reassigned tiers."""
        return replace(
            self,
            large=large_df,
            large_bands=_group_size_histogram(_sizes(large_df, self.group)),
        )

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> GroupedEntries:
        """Return a copy with ``transform`` applied to all entries. It may add columns or drop rows; bands are unchanged."""
        return replace(
            self,
            small=transform(self.small),
            large=None if self.large is None else transform(self.large),
        )

    @property
    def fields(self) -> list[str]:
        """Entry column names, excluding the group columns."""
        return [name for name in self.small.columns if name not in self.group]

    def placed(self) -> DataFrame:
        """Return one row per entry and tile, with the tile's ``low_block`` and ``high_block`` and an ``is_low`` flag."""
        single_tile_exprs = ["0L AS low_block", "0L AS high_block", "true AS is_low"]
        tiled_df = self.small.selectExpr(*self.group, *single_tile_exprs, *self.fields)
        return (
            tiled_df
            if self.large is None
            else tiled_df.unionByName(self._large_in_tiles())
        )

    def pairs(self, member_col: str) -> DataFrame:
        """Generate the pairs within each group, as described in :func:`tiled_pairs`."""
        tiled_df = self.placed().withColumn("entry", F.struct(*self.fields))

        # In a single-block tile, pair each entry with those after it; otherwise, pair it with the other block.
        tile_cols = self.group
        partners = "slice(low, place + 2, size(low) - place - 1)"
        if self.large is not None:
            tile_cols = [*tile_cols, "low_block", "high_block"]
            partners = f"if(low_block = high_block, {partners}, high)"
        is_ordered = f"x.{member_col} < y.{member_col}"
        return (
            tiled_df.repartition(get_task_count(tiled_df.sparkSession), *tile_cols)
            .groupBy(*tile_cols)
            .agg(
                F.expr("collect_list(if(is_low, entry, NULL)) AS low"),
                F.expr("collect_list(if(is_low, NULL, entry)) AS high"),
            )
            .selectExpr("*", "posexplode(low) AS (place, x)")
            .selectExpr(*self.group, "x", f"explode({partners}) AS y")
            .filter(f"x.{member_col} <> y.{member_col} AND x.tier + y.tier >= {ACTIVE}")
            .selectExpr(
                *self.group,
                f"if({is_ordered}, x, y) AS a",
                f"if({is_ordered}, y, x) AS b",
            )
        )

    def _large_in_tiles(self) -> DataFrame:
        """Hash each large-group entry to a block of its tier and replicate it for every block it must be paired with.

        A group's blocks are numbered from active to passive, so the blocks compatible with a tier always form
        a prefix. ``bounds`` holds the block numbers at which the three tier ranges start and end.
        """
        active, guarded, passive = (
            f"ceil(count_if(tier = {tier}) / {self.block})"
            for tier in (ACTIVE, GUARDED, PASSIVE)
        )
        bounds = F.expr(
            f"array(0, {active}, {active} + {guarded}, {active} + {guarded} + {passive}) AS bounds"
        )
        start = f"bounds[{ACTIVE} - tier]"
        end = f"bounds[{ACTIVE} - tier + 1]"
        num_partner_blocks = "bounds[tier + 1]"
        return (
            self.large.join(
                prepare_for_skew_join(self.large.groupBy(*self.group).agg(bounds)),
                self.group,
            )
            .selectExpr(
                "*",
                f"{start} + pmod(hash({', '.join(self.fields)}), {end} - {start}) AS own_block",
                f"explode(if({num_partner_blocks} > 0, sequence(0, {num_partner_blocks} - 1), NULL)) AS other_block",
            )
            .selectExpr(
                *self.group,
                "least(own_block, other_block) AS low_block",
                "greatest(own_block, other_block) AS high_block",
                "own_block <= other_block AS is_low",
                *self.fields,
            )
        )
