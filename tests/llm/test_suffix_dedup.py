"""Test that suffix array construction and merging find exactly the duplicate substrings, regardless of sharding."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.suffix_arrays import lcp_array, minimizers, suffix_array
from reelkin.llm.suffix_dedup import remove_repeated_bytes
from reelkin.llm.suffix_runs import SuffixRuns
from reelkin.llm.text_arrays import Texts
from tests.llm.brute_force import find_repeated_byte_ranges
from tests.llm.made_up import (
    make_corpus,
    make_edge_case_texts,
    generate_words,
    with_edge_case_ids,
)

PIECES = st.sampled_from(
    [b"\x00", b"\x00" * 9, b"a", b"ab", b"\xff", b"abracadabra" * 3]
)


@settings(deadline=None, database=None)
@given(st.binary(max_size=200) | st.lists(PIECES, max_size=80).map(b"".join))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, order).tolist() == expected_lcp


@pytest.mark.parametrize("size", [65_535, 65_536, 70_000])
def test_shard_sizes_around_64_kb_boundary(size):
    rng = random.Random(size)
    text = b"".join(
        rng.choices([rng.randbytes(length) for length in range(1, 90)], k=3000)
    )[:size]
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert sorted(order) == list(range(size))
    for prev_start, start, lcp in zip(order, order[1:], lcp_array(data, order)[1:]):
        assert text[prev_start : prev_start + lcp] == text[start : start + lcp]
        assert (
            text[prev_start + lcp : prev_start + lcp + 1]
            < text[start + lcp : start + lcp + 1]
        )
    assert (
        minimizers(data, 200, 66)[60_000:]
        == minimizers(data[60_000:], 200, 66) + 60_000
    ).all()


def sorted_entries(runs, texts):
    """Build a sorted run with one entry for each offset where a full anchor fits."""
    flat = Texts.of(pa.array(texts, pa.string()))
    offsets = [
        start + pos
        for start, text in zip(flat.bounds, texts)
        for pos in range(len(text) - runs.anchor + 1)
    ]
    run = runs.entries(
        flat, np.arange(len(texts)), np.array(offsets, np.int64), alone=False
    )
    return run[np.argsort(run.view(runs.fields)["ahead"], kind="stable")]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("a\x00", max_size=30) | st.text("abc", max_size=30), max_size=8),
    st.integers(3, 12),
)
def test_entry_spans_cover_only_duplicate_windows(texts, window_size):
    runs = SuffixRuns(window_size)
    run = sorted_entries(runs, texts)
    windows = [
        (doc, pos, start, (pos - start, texts[doc][start : start + window_size]))
        for doc, pos in run.view(runs.fields)[["doc", "place"]].tolist()
        for start in range(
            max(pos - runs.reach, 0), min(pos, len(texts[doc]) - window_size) + 1
        )
    ]
    counts = Counter(content for *_, content in windows)
    duplicate_starts = {}
    for doc, pos, start, content in windows:
        if counts[content] > 1:
            duplicate_starts.setdefault((doc, pos), []).append(start)
    expected = [
        (doc, starts[0], starts[-1] + window_size)
        for (doc, _), starts in duplicate_starts.items()
    ]
    assert runs.shared_windows(run).tolist() == expected


def test_many_singleton_runs_are_merged_into_one():
    runs, rng = SuffixRuns(30), random.Random(5)
    run = sorted_entries(
        runs, [" ".join(generate_words(rng, 900)).encode("ascii", "ignore").decode()]
    )
    singletons = [entry.tobytes() for entry in run[100:]]
    rng.shuffle(singletons)
    long_run, merged = runs.unpacked(
        Texts.of(pa.array([*singletons[:9], b"", run[:100].tobytes(), *singletons[9:]]))
    )
    assert long_run.tobytes() == run[:100].tobytes()
    assert sorted(entry.tobytes() for entry in merged) == sorted(singletons)
    assert (
        merged.view(runs.fields)["ahead"] == run[100:].view(runs.fields)["ahead"]
    ).all()


def assert_matches_brute_force(result_df, texts, window_size):
    rows = result_df.orderBy("doc_id").collect()
    assert [row.removed for row in rows] == find_repeated_byte_ranges(
        texts, window_size
    )
    for row, text in zip(rows, texts, strict=True):
        expected_bytes = bytearray((text or "").encode())
        for start, end in reversed(row.removed):
            del expected_bytes[start:end]
        assert row.kept_bytes == (None if text is None else expected_bytes)


@pytest.mark.parametrize(
    "shard_bytes, suffixes_per_part", [(37, 10_000), (500, 10_000), (90, 60)]
)
def test_binary_alphabet_across_shards_with_skewed_anchors(
    spark, shard_bytes, suffixes_per_part
):
    rng = random.Random(shard_bytes)
    texts = ["".join(rng.choices("a\x00", k=rng.randint(0, 90))) for _ in range(40)]
    result_df = remove_repeated_bytes(
        make_corpus(spark, texts), 14, shard_bytes, suffixes_per_part
    )
    assert_matches_brute_force(result_df, texts, 14)


def test_frequent_passages_above_and_just_below_min_length(spark):
    rng = random.Random(3)
    passage = " ".join(generate_words(rng, 20))[:40]
    too_short = " ".join(generate_words(rng, 20)).encode()[:29].decode(errors="ignore")
    texts = [
        f"{rng.getrandbits(80)}{too_short if n % 4 else passage}{rng.getrandbits(80)}"
        for n in range(60)
    ]
    assert_matches_brute_force(
        remove_repeated_bytes(make_corpus(spark, texts), 30, 300, 40), texts, 30
    )


def test_edge_case_texts_ids_and_columns(spark):
    texts = make_edge_case_texts()
    assert_matches_brute_force(
        remove_repeated_bytes(with_edge_case_ids(make_corpus(spark, texts))), texts, 200
    )
