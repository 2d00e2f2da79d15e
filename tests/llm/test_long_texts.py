"""Tests that peak memory for processing a 25 MB text stays within a small multiple of its size."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import divergence, quality, simhash, spelling, toxicity
from reelkin.llm.minhash import MinHash
from tests.llm.made_up import generate_words

READERS = {
    "quality": lambda batch: quality.compute_text_statistics(batch["text"]),
    "minhash": lambda batch: MinHash().signed(batch["text"]),
    "simhash": lambda batch: simhash.fingerprints(batch["text"]),
    "toxicity": lambda batch: toxicity._TokenizedTexts(batch["text"]),
    "spelling": spelling._word_counts,
    "divergence": divergence._document_counts,
}

# A memory pool must outlive every buffer allocated from it.
POOLS = {name: pa.proxy_memory_pool(pa.default_memory_pool()) for name in READERS}


@pytest.fixture(scope="module")
def block():
    words = np.random.default_rng(0).choice(
        np.array(generate_words(random.Random(0), 50_000), object), 3_500_000
    )
    return pa.record_batch({"text": [" ".join(words)], "lang": ["en"]})


@pytest.mark.parametrize("name", READERS)
def test_peak_numpy_and_arrow_memory_is_under_16x_input_size(block, name):
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(POOLS[name])
    tracemalloc.start()
    try:
        READERS[name](block)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
    assert 25e6 < block.nbytes < peak + POOLS[name].max_memory() < 16 * block.nbytes
