"""Aggregating a given list of movie pairs does not shuffle data needed only by other pairs."""

from collections import Counter
from itertools import combinations

from reelkin.functions.terms import once
from reelkin.operators import pairing, stripes
from tests.made_up import make_df, rows_of
from tests.test_stripes import make_skewed_ratings


def test_stripes_aggregate_only_requested_pairs(spark, monkeypatch):
    monkeypatch.setattr(stripes, "PLAIN_PAIRS", 0)
    ratings = sorted(make_skewed_ratings(0, [4.0]))
    counts = Counter((a[1], b[1]) for a, b in combinations(ratings, 2) if a[0] == b[0])
    requested_pairs = sorted({*list(counts)[::7], (1, 2)})
    pairs_df = make_df(
        spark, [*requested_pairs, (1, 77), (77, 78)], "movie_a bigint, movie_b bigint"
    )
    sums_df = pairing.sums_for_pairs(make_df(spark, ratings), {"met": once}, pairs_df)
    assert rows_of(sums_df) == [(*pair, counts[pair]) for pair in requested_pairs]
