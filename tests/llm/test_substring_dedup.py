"""Tests that prefix doubling finds exactly the repeated word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkin.llm import occurrences
from reelkin.llm.occurrences import (
    ShuffleRoute,
    fingerprint_partitioner,
    in_earlier_document,
)
from reelkin.llm.substring_dedup import (
    remove_repeated_passages,
    shared_passage_lengths,
    without_repeated_passages,
)
from tests.llm.brute_force import find_repeated_word_ranges, split_words
from tests.llm.made_up import (
    HASH_COLLISION_PAIRS,
    make_corpus,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
    with_conflicting_columns,
    with_edge_case_ids,
)


def assert_matches_brute_force(result, texts, window):
    rows = result.orderBy("doc_id").collect()
    assert [row.removed for row in rows] == find_repeated_word_ranges(texts, window)
    for row, text in zip(rows, texts, strict=True):
        expected_words = split_words(text)
        assert row.n_words == len(expected_words)
        for start, end in reversed(row.removed):
            del expected_words[start:end]
        assert split_words(row.text) == expected_words
        assert row.removed or row.text == text


@pytest.mark.parametrize("window, fanout", [(1, 100), (5, 100), (13, 100), (9, 2)])
def test_matches_brute_force_on_highly_repetitive_texts(spark, window, fanout):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    result = remove_repeated_passages(
        make_corpus(spark, texts), window, windows_per_part=150, fanout=fanout
    )
    assert_matches_brute_force(result, texts, window)


def test_handles_edge_case_texts_ids_and_columns(spark):
    texts = make_edge_case_texts()
    assert_matches_brute_force(
        remove_repeated_passages(with_edge_case_ids(make_corpus(spark, texts))),
        texts,
        50,
    )


def test_keeps_windows_that_differ_by_one_hash_colliding_word(spark):
    texts = [
        f"{' '.join(generate_words(random.Random(n), 12))} {word}"
        for n, pair in enumerate(HASH_COLLISION_PAIRS)
        for word in pair
    ]
    assert [
        row.removed
        for row in remove_repeated_passages(make_corpus(spark, texts), 13).collect()
    ] == [[]] * 4


def test_preserves_columns_and_whitespace_and_drops_only_fully_duplicated_documents(
    spark,
):
    texts = ["p q r s", "before\tit p q\nr s\n\nafter  it", " p q r s ", None, ""]
    docs = with_conflicting_columns(make_corpus(spark, texts)).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    deduped_df = without_repeated_passages(docs, 4, "n_chars")
    assert deduped_df.dtypes == docs.dtypes
    assert deduped_df.select("doc_id", "text", "n_chars", "removed").orderBy(
        "doc_id"
    ).collect() == [
        (0, "p q r s", -1, "theirs"),
        (1, "before\tit after  it", 19, "theirs"),
        (3, None, -1, "theirs"),
        (4, "", -1, "theirs"),
    ]


def test_doubling_continues_until_no_shared_windows_remain(spark):
    rng, texts = random.Random(0), []
    for passage_length in (7, 8, 31, 70):
        passage = apply_random_edits(
            rng, generate_words(rng, passage_length), passage_length
        )
        texts += [" ".join([f"in{copy}", *passage, f"out{copy}"]) for copy in range(2)]
    rows = (
        shared_passage_lengths(make_corpus(spark, texts), shortest=8)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.shared_words for row in rows] == [0, 0, 8, 8, 16, 16, 64, 64]


def test_hot_fingerprint_is_spread_across_partitions():
    records = {
        "name": np.full(8000, 7, np.uint64),
        "doc": np.arange(8000),
        "place": np.zeros(8000, np.int32),
    }
    sizes = (
        ShuffleRoute.to(8, fingerprint_partitioner(in_earlier_document))
        .sent(records)["size"]
        .to_numpy()
    )
    assert sizes.sum() == 8000
    assert sizes.max() < 1200


def make_hot_key_block(block_id, size):
    fingerprints = np.random.default_rng(block_id).integers(1, 2**64, size, np.uint64)
    fingerprints[::3] = 0
    return {
        "name": fingerprints,
        "doc": block_id * size + np.arange(size),
        "place": np.zeros(size, np.int32),
    }


def test_shuffle_chunks_stay_large_with_200_000_partitions():
    route = ShuffleRoute.to(200_000, fingerprint_partitioner(in_earlier_document))
    sizes = route.sent(make_hot_key_block(0, 320_000))["size"].to_numpy()
    assert len(sizes) < 450
    assert 500 < sizes.min() < sizes.max() < 1000

    relay_input = make_hot_key_block(1, 800_000)
    relay_input["name"] //= np.uint64(route.districts)
    relay_output = route.relayed(
        pa.table(occurrences.packed(relay_input, np.zeros(800_000, np.uint8)))
    )
    assert relay_output["part"].to_pylist() == list(range(route.lanes))
    assert (
        1500
        < relay_output["size"].to_numpy().min()
        < relay_output["size"].to_numpy().max()
        < 2100
    )


def test_relay_stage_merges_representatives_of_hot_fingerprint():
    def group_by_partition(batches):
        chunks = pa.Table.from_batches(batches).combine_chunks()
        return [
            chunks.filter(chunks["part"].to_numpy() == partition_id)
            for partition_id in range(route.parts)
        ]

    route = ShuffleRoute.to(
        100, fingerprint_partitioner(in_earlier_document), fanout=10
    )
    num_blocks = 2000
    relay_partitions = group_by_partition(
        route.sent(make_hot_key_block(block_id, 30)) for block_id in range(num_blocks)
    )
    final_partitions = group_by_partition(map(route.relayed, relay_partitions))
    assert (
        max(
            partition["size"].to_numpy().sum()
            for partition in relay_partitions + final_partitions
        )
        < num_blocks / 2
    )
    duplicate_ids = np.concatenate(
        [
            occurrences.find_duplicate_occurrences(partition, in_earlier_document)[
                "doc"
            ]
            for partition in final_partitions
        ]
    )
    assert sorted(duplicate_ids) == list(range(3, 30 * num_blocks, 3))


@pytest.mark.parametrize("rule", [in_earlier_document, occurrences.in_another_document])
def test_partitioning_is_deterministic_on_task_retry_with_reordered_input(rule):
    def get_partition_assignments(order):
        chunks = pa.table(
            ShuffleRoute.to(100, fingerprint_partitioner(rule), fanout=10).sent(
                occurrences.select_rows(records, order)
            )
        )
        rows = (chunks[i : i + 1] for i in range(len(chunks)))
        return {
            doc: row["part"][0].as_py()
            for row in rows
            for doc in occurrences.unpacked(row)["doc"]
        }

    records = make_hot_key_block(0, 600)
    assert get_partition_assignments(np.arange(600)) == get_partition_assignments(
        np.random.default_rng(0).permutation(600)
    )


def test_check_hash_resolves_fingerprint_collisions():
    records = {
        "name": np.full(4, 7, np.uint64),
        "check": np.array([1, 2, 1, 3], np.uint64),
        "doc": np.arange(4),
        "place": np.zeros(4, np.int32),
    }
    chunks = pa.table(
        ShuffleRoute.to(1, fingerprint_partitioner(in_earlier_document)).sent(records)
    )
    assert occurrences.find_duplicate_occurrences(chunks, in_earlier_document)[
        "doc"
    ].tolist() == [2]
