"""After a bulk delivery, the store packs all pair sums into blocks and still matches a full recomputation."""

from functools import partial

import pytest

from reelkin import Thresholds
from reelkin.maintenance import similarities
from reelkin.maintenance.packed_sums import PairSumsCodec
from reelkin.maintenance.similarities import SIMILARITIES
from reelkin.operators import stripes
from reelkin.sources.deliveries import apply_once
from tests.made_up import make_df, rows_of
from tests.measuring import work_done
from tests.test_maintenance import delivered, make_removal_delivery

PAIR_SUMS_SCHEMA = "movie_a bigint, movie_b bigint, co_ratings bigint, sum_xy double"
THRESHOLDS = Thresholds(support_above=2)
LONG_HISTORY = [(99, movie, 4.0) for movie in range(600)]
LOW_SUPPORT_PAIR_COUNT = 600 * 599 // 2


@pytest.fixture
def all_bulk(monkeypatch):
    monkeypatch.setattr(stripes, "PLAIN_PAIRS", 1000)
    monkeypatch.setattr(similarities, "BULK_BYTES", 0)
    monkeypatch.setattr(similarities, "SETTLING_SHARE", 0)


def make_uniform_ratings(users, movies):
    return [(user, movie, 4.0) for user in users for movie in movies]


def test_block_merge_is_exact_with_extreme_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    compacted_df = make_df(
        spark,
        [(min_id, max_id, 1, 0.1), (1, 2, 2, 8.0), (1, 3, 1, 4.0), (2, 3, 1, -1.0)],
        PAIR_SUMS_SCHEMA,
    )
    totals_df = make_df(spark, [(1, 2, 7, 28.0)], PAIR_SUMS_SCHEMA)
    self_pairs = [(5, 5, 1, 0.0), (5, 5, 0, 9.0)]
    deltas_df = make_df(
        spark,
        [(min_id, max_id, 1, 0.2), (1, 2, 1, 1.0), (1, 3, -1, -4.0), *self_pairs],
        PAIR_SUMS_SCHEMA,
    )
    codec = PairSumsCodec(compacted_df.schema, thin_support=2)
    blocks_df = codec.merged(
        *map(codec.packed, (compacted_df, totals_df, deltas_df))
    ).localCheckpoint()
    assert rows_of(codec.unpacked(blocks_df.filter("thin"))) == [
        (min_id, max_id, 2, 0.1 + 0.2),
        (2, 3, 1, -1.0),
    ]
    assert rows_of(codec.unpacked(blocks_df.filter("NOT thin"))) == [
        (1, 2, 8, 29.0),
        (5, 5, 1, 9.0),
    ]


def test_bulk_delivery_avoids_per_pair_shuffle_and_low_support_pairs_can_qualify(
    spark, store, all_bulk, monkeypatch
):
    add = partial(similarities.add_ratings, thresholds=THRESHOLDS)
    apply_once(store, delivered(spark, "first", LONG_HISTORY), add)
    with work_done(spark) as metrics:
        apply_once(
            store, delivered(spark, "second", make_uniform_ratings([1, 2], [1, 2])), add
        )
    assert metrics.shuffled_rows < LOW_SUPPORT_PAIR_COUNT / 10
    monkeypatch.setattr(similarities, "BULK_BYTES", 1 << 20)
    apply_once(
        store, delivered(spark, "small", make_uniform_ratings([3, 4], [3, 4])), add
    )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 2, 1.0, 3), (3, 4, 1.0, 3)]


def test_removals_update_similarities_and_keep_sums_packed(spark, store, all_bulk):
    delivery = delivered(
        spark, "all", LONG_HISTORY + make_uniform_ratings([1, 2], [1, 2, 3])
    )
    apply_once(
        store, delivery, partial(similarities.add_ratings, thresholds=THRESHOLDS)
    )
    apply_once(
        store,
        make_removal_delivery(spark, "one", [(99, 3)]),
        partial(similarities.withdraw_ratings, thresholds=THRESHOLDS),
    )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 2, 1.0, 3)]
    assert (
        sum(store.read(name).count() for name in store.table_labels())
        < LOW_SUPPORT_PAIR_COUNT / 10
    )


def test_bulk_upsert_updates_low_support_pairs_without_per_pair_shuffle(
    spark, store, all_bulk
):
    replace = partial(similarities.replace_ratings, thresholds=THRESHOLDS)
    apply_once(store, delivered(spark, "first", LONG_HISTORY), replace)
    with work_done(spark) as metrics:
        apply_once(
            store,
            delivered(
                spark,
                "later",
                [(99, 3, -4.0), *make_uniform_ratings([1, 2], [1, 2, 3])],
                "2023-01-01",
            ),
            replace,
        )
    assert rows_of(store.read(SIMILARITIES)) == [(1, 2, 1.0, 3)]
    assert metrics.shuffled_rows < LOW_SUPPORT_PAIR_COUNT / 10
