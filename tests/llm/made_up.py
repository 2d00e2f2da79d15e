"""Synthetic test corpora. All texts, insults, license notices and URLs here are fictitious."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ter", "an", "sü", "ré", "vo", "the", "ing"]
INSULTS = ["grubnose", "grubwit", "snarfle", "snarfhead"]

# Word pairs that collide under a hash that only adds a multiple of the length to the bytes.
HASH_COLLISION_PAIRS = [("x絨蚨", "ckk)/!qb"), ("o觻媓", "Zl]<,1\\b")]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"a b row repeats removed n_words score size source_size copies kept label labels component_id".split(),
    *"part name words rule host ids start end signature vector weight position odd.name".split(),
    *"term ordinal count slice bucket cell key mask longer fingerprint".split(),
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random,
    words: list[str],
    num_edits: int,
    replacements: list[str] | None = None,
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = (
            rng.choice(replacements) if replacements else f"x{rng.getrandbits(32)}"
        )
    return edited


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, but: str | None = None) -> DataFrame:
    extra_columns = {
        name: F.lit("theirs") for name in CONFLICTING_COLUMNS if name != but
    }
    return df.withColumns(extra_columns | {"tags": F.expr("map('from', 'them')")})


def with_edge_case_ids(docs: DataFrame) -> DataFrame:
    """Add an exact duplicate, a null-text copy and a null-ID copy of each row, plus conflicting columns."""
    null_text_docs, null_id_docs = (
        docs.withColumn(name, F.lit(None)) for name in ("text", "doc_id")
    )
    return with_conflicting_columns(
        docs.union(docs).union(null_text_docs).union(null_id_docs).coalesce(4)
    )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = " ".join(generate_words(rng, 70))
    base_words = generate_words(rng, 120)
    random_texts = [
        " ".join(generate_words(rng, rng.randint(40, 200))) for _ in range(30)
    ]
    return [
        *[
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            " one\n",
            "É",
            "é",
            "one two",
            "one\ttwo\n",
            "\x00",
        ],
        *[
            "a " * 400,
            "a " * 300,
            "ab" * 5000,
            "no\xa0break space\x85here\x1c 😀 ▁mark <s> 漢字",
        ],
        *["line\nline\n\n\nline \nline\r\n \n \n# * $ % & | < >", "x y z x y z x y w"],
        *[
            "Released UNDER the MIT-License; cc_by_nc, CC BY NC\nApache License, Version 2.0",
            "thunder the mit license",
        ],
        *[
            "cc by ncé Kcc by nc cc by nc",
            "apache license version 20 under the mİt license",
        ],
        *(
            " ".join(apply_random_edits(rng, base_words, num_edits))
            for num_edits in (0, 0, 1, 3, 6, 7, 8, 20)
        ),
        *(f"{text}\n{passage}\n{text[:50]}" for text in random_texts[:4]),
        *random_texts[4:],
        " ".join(generate_words(rng, 60_000))
        + " "
        + passage
        + " under the MIT license",
    ]


def write_edge_case_corpus(output_dir: Path, rows: int | None = None) -> str:
    rng = random.Random(2)
    texts = make_edge_case_texts()
    ids = rng.sample([*range(-20, 100), 2**40, 2**62], len(texts))
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(160)]
    vectors[50:56] = [
        None,
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None] * 16,
        vectors[0],
    ]
    vectors[101:109] = [vectors[100]] * 8
    urls = [
        None,
        "",
        "no scheme/net/",
        "://",
        "http://NET",
        "http://net/",
        "x://A.Example.NET/en/1?u=http://b.org/fr/",
    ]
    urls += [
        "http://planet/",
        "http://example.com/DE/",
        "ftp://É.org/fr/#x",
        "http://example.com?/de/",
        "a://b.net:1/",
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [rng.choice(["en", None]) for _ in ids],
            "source": [
                rng.choice(["web", "web", "Web", "é", "", "😀", "ｚ", None])
                for _ in ids
            ],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array([rng.choice([0, 1, 1, None]) for _ in ids], pa.int32()),
            "toxic": pa.array(
                [rng.choice([0] * 8 + [1, None]) for _ in ids], pa.int32()
            ),
        },
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "pages": {
            "page_id": range(len(urls) + 1),
            "url": [*urls, "http://example.org/" + "long/" * 50_000],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns)[:rows], output_dir / f"{name}.parquet")
    return str(output_dir)
