"""Jobs built on item similarities shuffle the rating rows only once per pair generation pass."""

import pyarrow.parquet as pq
import pytest

from reelkin.plans import similar_titles, updates
from reelkin.sources.tables import SCHEMAS
from tests.made_up import make_arrow_table, rated, rows_of
from tests.measuring import work_done
from tests.test_pairing_disk import make_pair_ratings, make_low_overlap_ratings


def run_and_measure_shuffle(spark, input_dir, query):
    """Return the query result and the number of rows shuffled per rating.

    The generated input has one high-confidence pair among many low-support pairs.
    """
    ratings = [
        rated(*row) for row in make_low_overlap_ratings() + make_pair_ratings(50)
    ]
    movies = [(i, -i, f"Movie {i}", "Drama", ratings[0][-1]) for i in (1, 2)]
    for name, rows in {"ratings": ratings, "movies": movies}.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), input_dir / f"{name}.parquet"
        )
    with work_done(spark) as metrics:
        result = rows_of(query(spark, str(input_dir)))
    return result, metrics.shuffled_rows / len(ratings)


def test_gated_release_job_shuffles_ratings_once_per_rebuild(spark, tmp_path):
    rows, shuffle_ratio = run_and_measure_shuffle(
        spark, tmp_path, updates.gated_release_job
    )
    assert rows == [(run_no, 1, 1, 0, True, 50) for run_no in (1, 2, 3)]
    assert shuffle_ratio < 3 * 1.9


@pytest.mark.parametrize(
    "query",
    [
        similar_titles.previewed_titles,
        similar_titles.written_titles,
        similar_titles.similar_titles_from_tables,
        similar_titles.confident_neighbours,
        similar_titles.stored_similarities,
        similar_titles.ranked_titles,
        similar_titles.unrounded_similarities,
        similar_titles.titled_similarities,
        similar_titles.confident_pairs,
        similar_titles.item_similarities,
        similar_titles.rounded_scores,
    ],
)
def test_similar_titles_step_shuffles_ratings_once(spark, tmp_path, query):
    (row,), shuffle_ratio = run_and_measure_shuffle(spark, tmp_path, query)
    assert 50 in row
    assert {-2, -1} <= set(row) or {"Movie 2", "Movie 1"} <= set(row)
    assert shuffle_ratio < 1.9
