"""Tests that each pipeline stage handles the records seeded for it. The insults are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelkin.scratch import materialize
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    INSULTS,
    apply_random_edits,
    generate_words,
)


@pytest.mark.result_of(query=corpus_pipeline.run, folder="odd_corpus")
def test_tokenizes_edge_case_documents(result, odd_corpus):
    texts = (
        pq.read_table(f"{odd_corpus}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    # The SentencePiece whitespace marker (U+2581) is the only character that does not round-trip.
    assert (
        len(result)
        and (result.lossless == ~result.doc_id.map(texts).str.contains("▁")).all()
    )
    assert result.doc_id.value_counts().max() <= 3
    assert (result.n_tokens == result.ids.map(len)).all() and result.n_tokens.min() > 0


@pytest.mark.result_of(query=corpus_pipeline.run, folder="empty_corpus")
def test_empty_corpus_produces_empty_result(result):
    assert result.empty


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_words(rng, 150) for _ in range(120)]
    passage = generate_words(rng, 60)
    toxic = [
        apply_random_edits(rng, generate_words(rng, 150), 5, INSULTS) for _ in range(30)
    ]
    with_passage = [
        [*generate_words(rng, 100), f"quote{i}", *passage] for i in range(3)
    ]
    texts = list(
        map(
            " ".join,
            [
                *clean,
                *toxic,
                clean[0],
                apply_random_edits(rng, clean[1], 1),
                *with_passage,
                passage,
            ],
        )
    )
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": "abc"[doc_id % 3],
            "n_chars": len(text),
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, "theirs")
        for doc_id, text in enumerate(texts)
    ]
    labels = {"doc_id": range(140), "toxic": [0] * 120 + [1] * 20}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    rows += [rows[5], rows[6] | {"doc_id": None, "lang": "en"}]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs[name] = docs.orderBy("doc_id").toArrow().to_pandas()

    assert set(stage_outputs["toxicity"].doc_id.dropna()) == {
        *range(120),
        *range(150, 156),
    }
    assert stage_outputs["near_dedup"].doc_id.tolist() == [
        *range(120),
        *range(152, 156),
    ]
    deduped = stage_outputs["substring_dedup"]
    assert deduped.text.str.split().tolist() == [
        *clean,
        with_passage[0],
        with_passage[1][:101],
        with_passage[2][:101],
    ]
    assert (deduped.n_chars == deduped.text.str.len()).all()
    mixed = stage_outputs["mixing"]
    words_per_source = mixed.text.str.split().str.len().groupby(mixed.source).sum()
    assert (words_per_source / words_per_source.sum()).tolist() == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.01
    )
    assert stage_outputs["sentencepiece"].doc_id.tolist() == mixed.doc_id.tolist()
    assert stage_outputs["sentencepiece"].lossless.all()
