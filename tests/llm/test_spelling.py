"""Tests that spelling variant groups match an all-pairs comparison, including when buckets are split repeatedly."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelkin.llm.spelling import (
    find_single_edit_pairs,
    spelling_variants,
    variant_groups,
)
from tests.llm.brute_force import is_one_edit_apart, expected_spelling_variants
from tests.llm.made_up import make_corpus, make_edge_case_texts, with_edge_case_ids


def make_word_counts(spark, rows):
    return with_edge_case_ids(
        spark.createDataFrame(rows, "word string, n bigint").selectExpr(
            "*", "1 doc_id", "'' text"
        )
    )


@given(st.sets(st.text("ab😀", min_size=3, max_size=4), min_size=1, max_size=70))
def test_single_edit_pairs_match_brute_force(words):
    words = list(words)
    actual = [
        pair
        for a, b, _ in find_single_edit_pairs(pa.array(words), 4, np.zeros(len(words)))
        for pair in zip(a, b)
    ]
    pairs = combinations(enumerate(words), 2)
    assert sorted(actual) == [
        (i, j) for (i, x), (j, y) in pairs if is_one_edit_apart(x, y) and len(x + y) > 6
    ]


def test_handles_oversized_buckets_ties_and_duplicate_rows(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(500)]
    words += [f"commonstart{word[:3]}commonending" for word in words] + [
        f"x{chr(0x4E00 + n)}y" for n in range(60)
    ]
    rows = [(word, rng.choice([1, 1, 2, 4, 9])) for word in words]
    totals = Counter()
    for word, n in rows:
        totals[word] += 4 * n
    counts_df = make_word_counts(
        spark, [*rows, (None, 5), ("", 5), ("uncounted", None), ("unused", 0)]
    )
    assert sorted(
        variant_groups(counts_df, bucket_words=8).collect()
    ) == expected_spelling_variants(totals)


def test_long_variant_chain_resolves_to_single_root(spark):
    rows = [("b" * step + "a" * (40 - step), 2**step) for step in range(41)]
    actual = variant_groups(
        spark.createDataFrame(rows, "word string, n bigint")
    ).collect()
    assert {row.root for row in actual} == {"b" * 40}
    assert sorted(actual) == expected_spelling_variants(dict(rows))


def test_finds_variants_in_edge_case_and_very_long_texts(spark):
    long_text = "Colour COLOUR colour,color ÉCOLE École école e×o÷e ĀaaaaaĀ " * 30_000
    texts = [*make_edge_case_texts()[:-1], long_text, "ab" * 4999 + "a"]
    tokens = (
        token.encode().lower().decode()
        for text in texts
        for token in re.findall("[A-Za-zÀ-ÿ]{5,}", text or "")
    )
    expected = expected_spelling_variants(
        {word: 3 * n for word, n in Counter(tokens).items()}
    )
    assert (
        sorted(
            spelling_variants(with_edge_case_ids(make_corpus(spark, texts))).collect()
        )
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", "12 34"]])
def test_corpus_without_words_has_no_groups(spark, texts):
    assert spelling_variants(make_corpus(spark, texts)).isEmpty()


def test_dominance_must_be_greater_than_one(spark):
    with pytest.raises(ValueError, match="dominance"):
        variant_groups(spark.createDataFrame([], "word string, n bigint"), dominance=1)
