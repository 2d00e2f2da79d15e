"""Tests that the boosted trees respect monotonic constraints and classify the quality of held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm.boosting import GradientBoosting
from reelkin.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from reelkin.sources.tables import read_table
from tests.llm.made_up import (
    HASH_COLLISION_PAIRS,
    make_corpus,
    generate_words,
    with_edge_case_ids,
)


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0
    )
    forest = GradientBoosting(trees=30).fit(features, labels, [1, -1, 0])
    deltas = []
    for feature in range(3):
        grid = np.repeat(rng.random((40, 1, 3)), 50, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 50)
        deltas.append(
            np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(40, 50))
        )
    assert deltas[0].min() >= -1e-12 and deltas[0].max() > 0.01
    assert deltas[1].max() <= 1e-12 and deltas[1].min() < -0.01
    assert deltas[2].min() < -0.01 and deltas[2].max() > 0.01


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = GradientBoosting().fit(features[:3000], labels[:3000], [0] * 4)
    assert (
        np.mean((forest.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.98
    )


def test_vectorized_scoring_matches_recursive_traversal():
    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            forest.left[node] + (row[forest.feature[node]] > forest.threshold[node]),
            row,
        )

    features = np.random.default_rng(0).integers(0, 6, (400, 3)).astype(float)
    forest = GradientBoosting(trees=10).fit(
        features, features[:, 0] * features[:, 1] > 2 * features[:, 2], [1, 0, -1]
    )
    rows = np.vstack([features, features + 0.5])
    logits = np.array(
        [sum(traverse(root, row) for root in forest.roots) for row in rows]
    )
    np.testing.assert_allclose(forest.probabilities(rows), 1 / (1 + np.exp(-logits)))


def test_hash_collisions_are_not_counted_as_repeats():
    texts = [
        template.format(*pair)
        for pair in HASH_COLLISION_PAIRS
        for template in ("{}\n{}", "a b {} a b {}")
    ]
    counts, _ = compute_text_statistics(pa.array(texts))
    assert not counts["n_dup_lines"].any() and not counts["n_repeat_words"].any()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    labels = read_table(spark, data_dir, "labels")
    return train_quality_model(
        read_table(spark, data_dir, "documents"), labels.where("doc_id % 2 = 0")
    )


def test_accuracy_on_held_out_labels(spark, data_dir, model):
    docs = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    scored = score_quality(docs.where("doc_id % 2 = 1"), model).toPandas()
    assert ((scored.score >= 0.5) == scored.quality).mean() > 0.95
    assert (scored.kept == (~scored.base_failed & (scored.score >= 0.5))).all()


def test_scores_all_edge_case_rows_and_applies_base_rules_at_exact_thresholds(
    spark, model
):
    distinct_words = [
        f"{word}{i}" for i, word in enumerate(generate_words(random.Random(0), 50))
    ]
    texts = [
        distinct_words,
        distinct_words[:49],
        distinct_words[:25] + ["so"] * 25,
        distinct_words[:24] + ["so"] * 26,
    ]
    rows = score_quality(
        with_edge_case_ids(make_corpus(spark, list(map(" ".join, texts)))), model
    ).collect()
    assert len(rows) == 16
    assert {(row.n_words, row.n_repeat_words, row.base_failed) for row in rows} == {
        (50, 0, False),
        (49, 0, True),
        (50, 25, False),
        (50, 26, True),
        (0, 0, True),
    }
