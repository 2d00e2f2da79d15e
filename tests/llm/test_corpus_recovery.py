"""Test that cross-document operators return complete results when shuffle output is lost mid-run."""

from concurrent.futures import ThreadPoolExecutor

from reelkin.llm import queries, queries_sql, simhash, spelling
from tests.comparing import assert_same_table, run_sql
from tests.llm.brute_force import find_repeated_byte_ranges
from tests.losing import shuffle_output_lost

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.WORDS_OUTSIDE_REPEATED_PASSAGES,
    queries.diverging_sources: queries_sql.SOURCE_DIVERGENCE,
}


def test_deduplication_and_source_divergence_recover_from_shuffle_loss(
    spark, small_dir
):
    selected_queries = [*REFERENCE_SQL, queries.repeated_bytes]
    with shuffle_output_lost(spark), ThreadPoolExecutor() as pool:
        *results, repeated_bytes = pool.map(
            lambda query: query(spark, small_dir).toArrow(), selected_queries
        )
    for result, sql in zip(results, REFERENCE_SQL.values()):
        expected = run_sql(sql, small_dir)
        assert_same_table(result.select(expected.column_names), expected)
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", small_dir)[
        "text"
    ].to_pylist()
    expected_removed = [
        sum(end - start for start, end in ranges)
        for ranges in find_repeated_byte_ranges(texts, 200)
    ]
    assert repeated_bytes.sort_by("doc_id")["n_removed"].to_pylist() == expected_removed


def test_spelling_variants_simhash_groups_and_source_mix_recover_from_shuffle_loss(
    spark, small_dir
):
    docs = queries.load_table(spark, small_dir, "documents")
    jobs = [
        lambda: spelling.spelling_variants(docs),
        lambda: simhash.hamming_groups(simhash.with_fingerprints(docs)),
        lambda: queries.source_mix(spark, small_dir),
    ]
    with ThreadPoolExecutor() as pool:
        with shuffle_output_lost(spark):
            results = list(pool.map(lambda job: job().toArrow(), jobs))
        for result, expected in zip(
            results, pool.map(lambda job: job().toArrow(), jobs)
        ):
            assert_same_table(result, expected)
