"""Tests that MinHash groups match an all-pairs comparison, including for large, heterogeneous buckets."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from reelkin.llm import crowds
from reelkin.llm.components import connected_components
from reelkin.llm.minhash import MinHash
from reelkin.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from reelkin.llm.near_links import Matcher
from reelkin.scratch import materialize
from tests.llm.brute_force import (
    near_duplicate_components,
    shingle_set,
    label_connected_components,
)
from tests.llm.made_up import (
    HASH_COLLISION_PAIRS,
    make_corpus,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
    with_edge_case_ids,
)


@pytest.mark.parametrize("edits", [5, 40, 150])
def test_signature_agreement_estimates_jaccard_similarity(edits):
    rng = random.Random(edits)
    minhash = MinHash(shingle_words=2, bands=200)
    words = generate_words(rng, 400)
    texts = [" ".join(words), " ".join(apply_random_edits(rng, words, edits))]
    first, second = map(minhash.signature, minhash.shingle_sets(pa.array(texts)))
    x, y = (shingle_set(text, 2) for text in texts)
    assert np.mean(first == second) == pytest.approx(len(x & y) / len(x | y), abs=0.05)


def test_groups_match_brute_force_for_chains_loose_clusters_and_boilerplate(spark):
    rng = random.Random(0)
    chain = [generate_words(rng, 60)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    base = generate_words(rng, 40)
    boilerplate = generate_words(rng, 13)
    cluster = [apply_random_edits(rng, base, rng.randint(2, 3)) for _ in range(250)]
    boilerplate_docs = [
        boilerplate + generate_words(rng, rng.randint(1, 5)) for _ in range(120)
    ]
    texts = [
        " ".join(words) for words in rng.sample(chain + cluster + boilerplate_docs, 411)
    ]
    rows = (
        near_duplicate_groups(make_corpus(spark, texts), 0.8, MinHash(shingle_words=2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == near_duplicate_components(texts, 2)
    assert [row.n_shingles for row in rows] == [
        len(shingle_set(text, 2)) for text in texts
    ]


def make_templated_texts(count):
    """Generate texts from a template where every fifth word takes one of ten values. The last 50 are near duplicates of the first 50."""
    rng = random.Random(0)
    texts = [
        [f"w{n}" if n % 5 else f"v{n}_{rng.randrange(10)}" for n in range(100)]
        for _ in range(count - 50)
    ]
    for original in texts[:50]:
        slots = rng.sample(range(5, 100, 5), 5)
        texts.append(
            [
                f"v{n}_{rng.randrange(10)}" if n in slots else word
                for n, word in enumerate(original)
            ]
        )
    return [" ".join(words) for words in texts]


def spy_on(monkeypatch, target, name, metric_expr):
    """Patch a function and return a list that records `metric_expr` for each DataFrame passed to it."""
    metrics, original = [], getattr(target, name)

    def wrapper(*args):
        args = [materialize(arg) if isinstance(arg, DataFrame) else arg for arg in args]
        metrics.extend(
            arg.selectExpr(metric_expr).first()[0]
            for arg in args
            if isinstance(arg, DataFrame)
        )
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
    return metrics


@pytest.mark.parametrize(
    "entry_cost, sharing_a_bucket", [(crowds.ENTRY_COST, 1), (0.1, 0.1)]
)
def test_prunes_candidate_pairs_for_templated_texts(
    spark, monkeypatch, entry_cost, sharing_a_bucket
):
    monkeypatch.setattr(crowds, "ENTRY_COST", entry_cost)
    bucket_pair_counts = spy_on(
        monkeypatch, crowds, "_plausible_in_buckets", "sum(members - 1) / 2"
    )
    candidate_counts, verified_counts = (
        spy_on(monkeypatch, Matcher, name, "count(*)")
        for name in ("plausible", "confirmed")
    )
    texts = make_templated_texts(2000)
    total_pairs = 2000 * 1999 / 2
    rows = (
        near_duplicate_groups(make_corpus(spark, texts), 0.8, MinHash(shingle_words=2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [*range(1950), *range(50)]
    assert sum(verified_counts) < 0.02 * total_pairs
    assert sum(candidate_counts) < 0.05 * total_pairs
    assert bucket_pair_counts[-1] < sharing_a_bucket * total_pairs


def test_drop_near_duplicates_handles_edge_cases_and_threshold_boundary(spark):
    texts = [
        *make_edge_case_texts(),
        "t u v",
        "t u u v",
        *HASH_COLLISION_PAIRS[0],
        *HASH_COLLISION_PAIRS[1],
    ]
    texts += [
        "k l m n o p q r",
        "k l m n o p q r s",
        "b c d e f g h",
        "b c d e f g h i",
    ]
    docs = with_edge_case_ids(make_corpus(spark, texts))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = sorted(set(near_duplicate_components(texts, 5)))
    assert len(texts) - 3 not in expected and len(texts) - 1 in expected
    assert [
        (row.doc_id, row.text) for row in deduped_df.orderBy("doc_id").collect()
    ] == [(n, texts[n]) for n in expected]


def test_connected_components_for_chain_and_star_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=70
    )
    assert sorted(components_df.collect()) == list(
        enumerate(label_connected_components(400, edges))
    )
