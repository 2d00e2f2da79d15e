"""Test the accuracy of approximate queries against exact results."""

import numpy as np
import pandas as pd
import pytest

from reelkin.plans import estimates, estimates_sql, graphs
from reelkin.plans.inputs_sql import CURRENT, NEIGHBOURS
from reelkin.plans.measures_sql import FULL_COSINES
from tests.comparing import run_sql_to_pandas

PAIR_KEY = ["movie_a", "movie_b"]


@pytest.fixture(scope="module")
def exact_cosines(data_dir):
    return run_sql_to_pandas(estimates_sql.EXACT_COSINES, data_dir)


@pytest.mark.result_of(query=estimates.approx_similarities)
def test_approx_similarities_have_low_error_and_high_recall(result, exact_cosines):
    result = result.merge(exact_cosines, on=PAIR_KEY, how="left")
    assert (result.support == result.co_ratings).all()
    assert (
        ((result.score - result.cosine).abs() <= 0.01) & (result.cosine > 0.94)
    ).mean() > 0.98
    expected_pairs = exact_cosines.query("support >= 75 and cosine > 0.96")
    assert (
        len(expected_pairs.merge(result, on=PAIR_KEY)) > 0.98 * len(expected_pairs) > 0
    )


@pytest.mark.result_of(query=estimates.approx_full_cosine_pairs)
def test_approx_full_cosines_have_low_error_and_high_recall(result, data_dir):
    exact = run_sql_to_pandas(
        f"SELECT movie_id AS movie_a, neighbour_id AS movie_b, similarity AS cosine FROM ({FULL_COSINES})"
        " WHERE movie_id < neighbour_id AND fewer_raters > 10",
        data_dir,
    )
    result = result.merge(exact, on=PAIR_KEY, how="left")
    assert result.cosine.notna().all()
    assert (result.similarity >= 0.25).all()
    assert ((result.similarity - result.cosine).abs() <= 0.1).mean() > 0.99
    assert (result.cosine >= 0.35).sum() > 0.98 * (exact.cosine >= 0.35).sum() > 0


@pytest.mark.result_of(query=estimates.copycat_accounts)
def test_near_duplicate_accounts_have_exact_scores_and_high_recall(result, data_dir):
    exact = run_sql_to_pandas(estimates_sql.EXACT_COPYCATS, data_dir)
    assert not result.duplicated(["user_a", "user_b"]).any()
    assert len(result.merge(exact)) == len(result) > 0.98 * len(exact) > 0
    assert (result.jaccard == 1).sum() == (exact.jaccard == 1).sum()


@pytest.mark.result_of(query=estimates.sample_user_histories)
def test_sampling_preserves_short_histories_and_downsamples_long_ones_uniformly(
    result, data_dir
):
    latest_ratings = run_sql_to_pandas(f"WITH {CURRENT} SELECT * FROM latest", data_dir)
    latest_ratings["place"] = latest_ratings.groupby("user_id").movie_id.rank(pct=True)
    history_lengths = latest_ratings.groupby("user_id").size()
    sampled = result.merge(latest_ratings)
    assert len(sampled) == len(result)
    pd.testing.assert_series_equal(
        sampled.groupby("user_id").size(), history_lengths.clip(upper=100)
    )
    assert (sampled.history_length == sampled.user_id.map(history_lengths)).all()
    downsampled = sampled[sampled.history_length > 100]
    assert (downsampled.place <= 0.5).mean() == pytest.approx(
        0.5, abs=0.01 + 2 / np.sqrt(len(downsampled))
    )


@pytest.mark.result_of(query=estimates.approx_genre_reach)
def test_approx_genre_reach_is_within_tolerance(result, data_dir):
    exact = (
        run_sql_to_pandas(estimates_sql.EXACT_GENRE_REACH, data_dir)
        .set_index(["genre", "period"])
        .sort_index()
    )
    result = result.set_index(["genre", "period"]).sort_index()
    pd.testing.assert_series_equal(result.rating_count, exact.rating_count)
    np.testing.assert_allclose(result.raters, exact.raters, rtol=0.04, atol=1)


@pytest.mark.result_of(query=estimates.approx_cosine_quantiles)
def test_approx_cosine_quantiles_are_observed_values_within_rank_tolerance(
    result, exact_cosines
):
    rows = list(result.itertuples(index=False))
    bands = {1: "support <= 10", 11: "10 < support < 50", 50: "support >= 50"}
    assert sorted(row[:2] for row in rows) == [
        (band, pct) for band in bands for pct in (5, 25, 50, 75, 95)
    ]
    for row in rows:
        cosines = exact_cosines.query(bands[row.support_from]).cosine
        lower_rank = (cosines < row.cosine - 1e-9).sum()
        upper_rank = (cosines <= row.cosine + 1e-9).sum()
        tolerance = 1 + 0.005 * len(cosines)
        assert row.pair_count == len(cosines)
        assert lower_rank < upper_rank
        assert (
            lower_rank - tolerance
            <= len(cosines) * row.pct / 100
            <= upper_rank + tolerance
        )


@pytest.mark.result_of(query=graphs.similarity_communities)
def test_communities_cover_all_vertices_and_exceed_modularity_threshold(
    result, data_dir
):
    edges = run_sql_to_pandas(f"WITH {NEIGHBOURS} SELECT * FROM link", data_dir)
    result = result.set_index("movie_id").sort_index()
    assert list(result.index) == sorted(set(edges.movie_id))
    community = edges.movie_id.map(result.community_id)
    internal_weights = edges.score * (
        community == edges.neighbour_id.map(result.community_id)
    )
    internal_shares = (
        internal_weights.groupby(edges.movie_id).sum()
        / edges.groupby("movie_id").score.sum()
    )
    np.testing.assert_allclose(result.inside_share, internal_shares)
    null_model_share = (
        (edges.score.groupby(community).sum() / edges.score.sum()) ** 2
    ).sum()
    assert internal_weights.sum() / edges.score.sum() - null_model_share > 0.3
