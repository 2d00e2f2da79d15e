"""Tests that the backtracking encoder and the decoder match the SentencePiece library."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.backtracking import BacktrackingEncoder
from reelkin.llm.queries import PIECE_MODEL, load_piece_vocabulary
from reelkin.llm.sentence_pieces import decode, encode
from tests.llm.made_up import make_corpus, make_edge_case_texts, with_edge_case_ids


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-4, 0)),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_bpe_merges_with_tied_and_unreachable_pieces(scores, word):
    scores = {"a": 0, "b": 0} | scores
    pieces = list(scores)
    encoder = BacktrackingEncoder(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        list(scores.values()),
    )
    assert [pieces[piece_id] for piece_id in encoder.encode(word)] == encoder.merged(
        word
    )


def test_encode_matches_sentencepiece_on_edge_cases_and_concatenated_pieces(
    spark, library
):
    rng = random.Random(0)
    vocabulary = load_piece_vocabulary()
    pieces = [
        *filter(None, vocabulary.pieces),
        *[" ", "  ", "\n", "▁", "🦜", "\U0010ffff", "́"] * 800,
    ]
    texts = [*make_edge_case_texts(), *(" " * count + "x" for count in range(40))]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(500)]
    rows = (
        encode(
            with_edge_case_ids(make_corpus(spark, texts)), vocabulary, and_decode=True
        )
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == 4 * len(texts)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert (
            row["decoded"]
            == library.decode(row["ids"])
            == (row["text"] or "").replace("▁", " ")
        )


def test_decodes_id_sequences_the_encoder_never_produces(spark, library):
    rng = random.Random(1)
    ids = [
        0,
        1,
        2,
        *library.piece_to_id(
            ["▁", "▁▁", "▁the", "er", "<0x20>", "<0xC3>", "<0xA9>", "<0xE2>", "<0xFF>"]
        ),
    ]
    sequences = [rng.choices(ids, k=rng.randint(0, 6)) for _ in range(2000)]
    ids_df = spark.createDataFrame(
        [(row,) for row in [*sequences, None, [None, ids[5]]]], "ids array<int>"
    )
    decoded = [row.decoded for row in decode(ids_df, load_piece_vocabulary()).collect()]
    assert decoded == [*map(library.decode, sequences), "", "the"]
