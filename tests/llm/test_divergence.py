"""Tests for transducer minimality and ordinals, and for source divergence against a reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelkin.llm.divergence import PartitionConfig, source_divergence
from reelkin.llm.tallies import count_by_key
from reelkin.llm.text_arrays import Texts
from reelkin.llm.transducer import Transducer, build_vocabulary
from tests.llm.made_up import (
    make_corpus,
    make_edge_case_texts,
    generate_words,
    with_conflicting_columns,
)

TERMS = st.sets(
    st.text("ab\x00é😀", min_size=1, max_size=6).map(str.encode),
    min_size=1,
    max_size=40,
)


def reference_divergence(rows, min_documents, top_terms):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(lang, term_counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }

    for (lang, source), term_counts in counts.items():
        peers = {
            other: other_counts
            for (other_lang, other), other_counts in counts.items()
            if other_lang == lang
        }
        source_dist, lang_dist = smoothed_distribution(
            lang, term_counts
        ), smoothed_distribution(lang, sum(peers.values(), Counter()))
        distances = {
            other: sum(
                abs(source_dist[t] - q)
                for t, q in smoothed_distribution(lang, peers[other]).items()
            )
            for other in peers
        }
        pairs = sorted(
            (-value, other.encode())
            for other, value in distances.items()
            if other != source
        )
        terms = sorted(
            (lang_dist[term] - p, term)
            for term, p in source_dist.items()
            if term_counts[term] and p > lang_dist[term]
        )
        for part, items in (("pair", pairs), ("term", terms[:top_terms])):
            yield from (
                (lang, source, part, item.decode(), -value, rank)
                for rank, (value, item) in enumerate(items, 1)
            )


@given(TERMS, TERMS)
def test_transducer_is_minimal_and_returns_sorted_ordinals(terms, other_terms):
    terms, lookup_terms = sorted(terms), [*terms, *other_terms]
    transducer = Transducer.of_sorted(terms)
    spans = Texts.of(pa.array(lookup_terms))
    ordinals = transducer.ordinals(spans.data, spans.bounds[:-1], spans.bounds[1:])
    assert ordinals.tolist() == [
        terms.index(term) if term in terms else -1 for term in lookup_terms
    ]
    prefixes = {term[:end] for term in terms for end in range(len(term) + 1)}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(transducer.final) == len(suffix_sets)


def test_ordinals_are_contiguous_across_shards(spark):
    terms = [*generate_words(random.Random(0), 500), "ｚ", "😀"]
    terms_df = spark.createDataFrame(pa.table({"term": [*terms, "", None]}))
    vocabulary = build_vocabulary(terms_df, shard_bytes=200)
    assert vocabulary.shards.count() > 8
    assert sorted(vocabulary.terms.select("ordinal", "term").collect()) == list(
        enumerate(sorted(set(terms)))
    )


def test_count_by_key_is_correct_with_tiny_memory_budget(spark):
    def text_lengths(batch):
        return pa.table(
            {
                "length": [len(text) for text in batch["text"].to_pylist()],
                "n": [1] * len(batch),
            }
        )

    docs = make_corpus(spark, ["x" * (600_000 + i % 3) for i in range(12)]).coalesce(1)
    counts_df = count_by_key(docs, text_lengths, "length bigint", held_bytes=20)
    assert sorted(counts_df.collect()) == [(600_000, 4), (600_001, 4), (600_002, 4)]


@pytest.mark.parametrize(
    "sizes",
    [PartitionConfig(300, 1 << 20, 3, 50), PartitionConfig(300, 0)],
    ids=["small tiles", "no broadcast"],
)
def test_divergence_matches_reference_on_edge_cases_across_partition_configs(
    spark, sizes
):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "ｚ", "", None]
    shared_prefix_text = " ".join(
        f"Sameprefix{suffix}" for suffix in generate_words(rng, 80)
    )
    texts = [
        *make_edge_case_texts(),
        *[f"{shared_prefix_text} Tie1ties 😀 ｚ {'ab' * 3000}"] * 12,
    ]
    rows = [(rng.choice(["en", "", None]), rng.choice(sources), text) for text in texts]
    rows += [
        *rows[:30],
        ("en", "mute", "12 ?"),
        ("rare", "a", "once"),
        ("rare", "b", None),
        ("alone", "a", "x"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, source string, text string")
    )
    divergence_df = source_divergence(docs, min_documents=3, top_terms=7, sizes=sizes)
    assert sorted(divergence_df.collect()) == sorted(reference_divergence(rows, 3, 7))
