"""Tests that SimHash fingerprints match a reference and block tables find every pair within the Hamming radius."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelkin.llm.shingles import intersection_and_union_sizes, shingle_counts
from reelkin.llm.simhash import (
    fingerprint,
    fingerprints,
    hamming_groups,
    hamming_similarity,
    table_masks,
    with_fingerprints,
)
from tests.llm.brute_force import (
    shingle_set,
    label_connected_components,
    sliding_windows,
    split_words,
)
from tests.llm.made_up import (
    make_corpus,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
    with_conflicting_columns,
    with_edge_case_ids,
)

SHORT_TEXTS = st.none() | st.text("aAb \n", max_size=14)


def reference_fingerprint(text):
    words = tuple(word.lower() for word in split_words(text))
    term_counts = Counter(
        b" ".join(term).decode()
        for term in sliding_windows(words, min(2, len(words)))
        if term
    )
    votes = [0] * 64
    for term_hash, count in zip(
        shingle_counts(pa.array(list(term_counts), pa.string()), 2)[0].tolist(),
        term_counts.values(),
    ):
        for bit in range(64):
            votes[bit] += count.bit_length() * (1 if term_hash >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


@given(
    st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingles_are_counted_and_compared_as_sets(pairs, length):
    first, second = (pa.array(texts, pa.string()) for texts in zip(*pairs))
    sets = [(shingle_set(x, length), shingle_set(y, length)) for x, y in pairs]
    assert list(zip(*intersection_and_union_sizes(first, second, length))) == [
        (len(x & y), len(x | y)) for x, y in sets
    ]
    assert np.diff(shingle_counts(first, length)[2]).tolist() == [
        len(x) for x, _ in sets
    ]


def test_fingerprints_match_reference_on_edge_case_rows(spark):
    docs = with_edge_case_ids(make_corpus(spark, make_edge_case_texts()))
    expected = {text: reference_fingerprint(text) for text in make_edge_case_texts()}
    fingerprinted_df = with_fingerprints(docs)
    assert fingerprinted_df.columns == docs.columns
    rows = fingerprinted_df.select("text", "fingerprint").collect()
    assert len(rows) == docs.count()
    assert all(row.fingerprint % 2**64 == expected[row.text] for row in rows)
    assert expected[None] == expected[""] == 0


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(0)
    texts = [generate_words(rng, 300) for _ in range(60)]
    rows = [
        (n, " ".join(words), " ".join(apply_random_edits(rng, words, n)))
        for words in texts
        for n in (0, 3, 60, 300)
    ]
    pairs_df = spark.createDataFrame(rows, "edits int, text string, other string")
    pairs_df = pairs_df.withColumn(
        "likeness", hamming_similarity(fingerprint("text"), fingerprint("other"))
    )
    identical, lightly_edited, heavily_edited, unrelated = (
        row[1] for row in sorted(pairs_df.groupBy("edits").avg("likeness").collect())
    )
    assert identical == 1 > lightly_edited > 0.9 > heavily_edited > 0.65
    assert unrelated == pytest.approx(0.5, abs=0.03)


def test_appending_to_long_text_changes_fingerprint():
    prefix = "one two " * 200_000
    first, second = fingerprints(
        pa.array([prefix, prefix + " ".join(generate_words(random.Random(0), 2000))])
    )
    assert first != second


@pytest.mark.parametrize("radius, key_blocks, bucket_size", [(3, 3, 512), (5, 1, 16)])
def test_hamming_groups_find_all_pairs_within_radius(
    spark, radius, key_blocks, bucket_size
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(12))]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        values.append(rng.choice([values[0], rng.choice(values)]) ^ flip_mask)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(values), 2)
        if (x ^ y).bit_count() <= radius
    ]
    degrees = Counter(node for edge in edges for node in edge)
    groups = label_connected_components(len(values), edges)
    rows = list(enumerate(np.array(values, np.uint64).view(np.int64).tolist()))
    docs = spark.createDataFrame(
        [*rows, *rows[:9], (None, 0), (999, None)], "doc_id bigint, fingerprint bigint"
    )
    result = hamming_groups(
        with_conflicting_columns(docs, but="fingerprint"),
        radius,
        key_blocks,
        bucket_size,
    )
    assert sorted(result.collect()) == [
        (n, degrees[n], groups[n]) for n in range(len(values))
    ]


def test_empty_input_has_no_groups_and_invalid_radius_raises(spark):
    assert hamming_groups(with_fingerprints(make_corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="cannot be cut"):
        table_masks(64, 1)
