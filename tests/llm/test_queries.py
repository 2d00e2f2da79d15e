"""Tests for corpus queries against SQL, brute-force and SentencePiece references on sample, edge-case and empty tables."""

import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest
import sentencepiece

from reelkin.llm import queries, queries_sql
from tests.comparing import assert_same_table, run_sql, run_sql_to_pandas
from tests.llm.brute_force import find_repeated_byte_ranges

FOLDERS = ["small_dir", "odd_corpus", "empty_corpus"]
REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_vectors: queries_sql.EXACT_NEAREST_VECTORS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.license_findings: queries_sql.BASE_LICENSE_PLACES,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
    queries.repeated_passages: queries_sql.WORDS_OUTSIDE_REPEATED_PASSAGES,
    queries.diverging_sources: queries_sql.SOURCE_DIVERGENCE,
}


def parametrize_over_folders(*query_fns):
    cases = [
        pytest.param(
            query,
            name,
            marks=pytest.mark.result_of(query=query, folder=name),
            id=f"{query.__name__}-{name}",
        )
        for query in query_fns
        for name in FOLDERS
    ]
    return pytest.mark.parametrize("query, folder", cases, indirect=["folder"])


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def read_texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def digest(content):
    return hashlib.sha256(content).hexdigest()


@parametrize_over_folders(*REFERENCE_SQL)
def test_sql_expressible_columns_match_reference_sql(result_table, query, folder):
    expected = run_sql(REFERENCE_SQL[query], folder)
    assert_same_table(result_table.select(expected.column_names), expected)


@parametrize_over_folders(queries.piece_round_trips)
def test_token_digests_match_sentencepiece(result, query, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    encoded = {
        doc_id: tokenizer.encode(text) for doc_id, text in read_texts(folder).items()
    }
    assert sorted(result.itertuples(index=False)) == sorted(
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids)).encode()),
            digest(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in encoded.items()
    )


@parametrize_over_folders(queries.repeated_bytes)
def test_byte_digests_match_brute_force(result, query, folder):
    texts, expected = read_texts(folder), []
    for (doc_id, text), ranges in zip(
        texts.items(), find_repeated_byte_ranges(list(texts.values()), 200)
    ):
        deduped = bytearray(original := text.encode())
        for start, end in reversed(ranges):
            del deduped[start:end]
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduped),
                len(ranges),
                digest(deduped),
            )
        )
    assert sorted(result.itertuples(index=False)) == sorted(expected)


@parametrize_over_folders(queries.toxicity_scores)
def test_every_document_gets_a_toxicity_score(result, query, folder):
    assert sorted(result.doc_id) == sorted(read_texts(folder))
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all()
    assert (result.predicted == (result.score >= 0.7)).all()


@pytest.mark.result_of(query=queries.toxicity_scores)
def test_toxicity_model_generalizes_to_held_out_labels(result, data_dir):
    rows = result[result.held_out].merge(
        run_sql_to_pandas("SELECT * FROM labels", data_dir)
    )
    toxic = rows[rows.toxic == 1]
    clean = rows[rows.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.85
    assert toxic.predicted.mean() > 0.5
    assert clean.predicted.mean() < 0.03


@pytest.mark.result_of(query=queries.url_verdicts)
def test_url_verdict_uses_matching_rule_and_falls_back_to_model(result):
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    has_rule = result.rule.notna()
    assert set(result.rule[has_rule]) == set(verdicts)
    assert (result.verdict[has_rule] == result.rule[has_rule].map(verdicts)).all()
    assert ((result.verdict == "block") == (result.score > 0.5))[~has_rule].all()
