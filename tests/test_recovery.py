"""Jobs return complete results despite repeated loss of shuffle output during execution."""

from concurrent.futures import ThreadPoolExecutor

from reelkin.plans import similar_titles, similar_titles_sql, updates, updates_sql
from tests.comparing import assert_same_table, run_sql
from tests.losing import shuffle_output_lost

REFERENCE_SQL = {
    similar_titles.similar_titles_from_tables: similar_titles_sql.SIMILAR_TITLES,
    updates.incremental_similarities: similar_titles_sql.SIMILARITIES,
    updates.upsert_current_ratings: updates_sql.CURRENT_RATINGS,
}


def test_main_and_incremental_jobs_recover_from_lost_shuffle_output(spark, small_dir):
    with shuffle_output_lost(spark), ThreadPoolExecutor() as pool:
        results = list(
            pool.map(lambda query: query(spark, small_dir).toArrow(), REFERENCE_SQL)
        )
    for result, sql in zip(results, REFERENCE_SQL.values()):
        assert_same_table(result, run_sql(sql, small_dir))
