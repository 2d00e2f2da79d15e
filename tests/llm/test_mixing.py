"""Tests that pivotal sampling meets each source's target without bias by document size."""

import math
import struct
from collections import defaultdict

import pytest
import xxhash

from reelkin.llm.mixing import cycled_weights, mix_sources, named_weights, plan_mix
from tests.llm.made_up import make_corpus, with_edge_case_ids


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id % 2 = 0, 2, 30)) AS text",
        "CASE WHEN id < 4000 THEN 'hot' WHEN id < 5900 THEN 'mid' END AS source",
    )
    weight_fn = named_weights({"hot": 1, "mid": 2, None: 5})
    plan, repartitioned_plan = (
        plan_mix(df, weight_fn, fan_in=12).sort("doc_id").toPandas()
        for df in (docs, docs.repartition(3))
    )
    assert plan.equals(repartitioned_plan)

    plan["taken"] = plan.copies * plan["size"]
    sources = plan.groupby("source_size").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert sources.target.to_dict() == pytest.approx(
        {1600: 4800, 30_400: 60_800, 64_000: 30_400}
    )
    assert (sources.taken - sources.target).abs().max() <= 15
    assert (plan.copies - plan.target / plan.source_size).abs().max() < 1
    mean_copies_by_size = plan[plan.doc_id < 4000].groupby("size").copies.mean()
    assert mean_copies_by_size.tolist() == pytest.approx([0.475, 0.475], abs=0.03)


def spark_hash(format_codes, *values):
    state = 42
    for format_code, value in zip(format_codes, values):
        state = xxhash.xxh64_intdigest(struct.pack(f"<{format_code}", value), state)
    return (state + 2**63) % 2**64 - 2**63


def reference_pivotal_sample(sizes, fraction, fan_in):
    masses = {doc: fraction * size for doc, size in enumerate(sizes)}
    selected = set()
    node_by_doc = {
        doc: spark_hash("qi", doc, 0) % math.ceil(len(sizes) / fan_in) for doc in masses
    }
    level = 0
    while len(node_by_doc) > 1:
        docs_by_node = defaultdict(list)
        for doc in sorted(node_by_doc, key=lambda doc: (-sizes[doc], doc)):
            docs_by_node[node_by_doc.pop(doc)].append(doc)
        for node, (pivot, *candidates) in docs_by_node.items():
            for candidate in candidates:
                total_mass = masses[pivot] + masses[candidate]
                pair_hash = spark_hash("qqii", pivot, candidate, 0, level)
                max_mass = min(total_mass, sizes[pivot])
                min_mass = max(total_mass - sizes[candidate], 0)
                pivot_wins = (pair_hash / 2**64 + 0.5) * (
                    max_mass - min_mass
                ) < masses[pivot] - min_mass
                winner, loser = (pivot, candidate) if pivot_wins else (candidate, pivot)
                if total_mass >= sizes[winner]:
                    selected.add(winner)
                    pivot, masses[loser] = loser, total_mass - sizes[winner]
                else:
                    pivot, masses[winner] = winner, total_mass
            node_by_doc[pivot] = node // fan_in
        level += 1
    return selected | {doc for doc in node_by_doc if 2 * masses[doc] >= sizes[doc]}


def test_copy_counts_match_reference_pivotal_sample(spark):
    sizes = [1 + 7 * doc % 23 for doc in range(300)]
    docs = make_corpus(spark, ["w " * size for size in sizes]).selectExpr(
        "*", "'only' AS source"
    )
    plan = (
        plan_mix(docs, named_weights({"only": 1}), volume=1.375, fan_in=8)
        .orderBy("doc_id")
        .collect()
    )
    sampled_ids = reference_pivotal_sample(sizes, 0.375, 8)
    assert [row.copies for row in plan] == [
        1 + (doc in sampled_ids) for doc in range(300)
    ]


def test_mix_sources_handles_edge_case_rows_and_columns(spark):
    rows = [
        (1, "a b", "x"),
        (2, "c d", "x"),
        (3, None, "x"),
        (4, "", "empty"),
        (5, "w " * 8, "unwanted"),
    ]
    docs = with_edge_case_ids(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )
    mixed_df = mix_sources(docs, named_weights({"x": 1, "empty": 1}))
    assert mixed_df.dtypes == docs.dtypes
    assert (
        sorted((row.doc_id, row.text) for row in mixed_df.collect())
        == [(1, "a b")] * 3 + [(2, "c d")] * 3
    )


def test_targets_with_one_source_per_document(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'a b' AS text", "lpad(string(id), 4, '0') AS source"
    )
    plan = plan_mix(docs, cycled_weights([1, 2, 3])).toPandas()
    assert (plan.target == plan.doc_id % 3 + 1).all()
