"""Queries that run each corpus operator over the full tables in a data directory and return a compact report.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import (
    bit_search,
    divergence,
    licenses,
    mixing,
    near_dedup,
    quality,
    sentence_pieces,
    substring_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
)
from reelkin.llm.minhash import MinHash
from reelkin.llm.url_filter import UrlRule
from reelkin.session import prepare_workers
from reelkin.sources.tables import read_table

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Prepare the session's workers for the corpus operators and read a table from ``data_dir``."""
    prepare_workers(spark)
    return read_table(spark, data_dir, name)


def held_out() -> Column:
    """Return a predicate that selects the third of the documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled ``docs``, excluding the holdout set."""
    return toxicity.train_toxicity_model(
        docs, load_table(spark, data_dir, "labels").filter(~held_out())
    )


def load_piece_vocabulary(
    tokenizer_dir: str | None = None,
) -> sentence_pieces.Vocabulary:
    """Load the SentencePiece vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return sentence_pieces.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one to keep in each cluster."""
    return near_dedup.near_duplicate_groups(
        load_table(spark, data_dir, "documents"), 0.8, MinHash(shingle_words=2)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = load_table(spark, data_dir, "embeddings")
    return bit_search.nearest_neighbours(
        bit_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    pages = load_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.starter_labels(spark))
    return url_filter.classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the quality model."""
    docs = load_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, load_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the holdout set."""
    docs = load_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its first and last base phrase matches."""
    base_signatures = [
        licenses.Signature.of_phrase(phrase, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    scanned = licenses.scan_licenses(
        load_table(spark, data_dir, "documents"),
        licenses.standard_signatures() + base_signatures,
    )
    return scanned.withColumn(
        "base", F.expr("filter(detections, detection -> detection.pinned)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    tokenized = sentence_pieces.encode(
        load_table(spark, data_dir, "documents"),
        load_piece_vocabulary(),
        and_decode=True,
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(
        load_table(spark, data_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan = mixing.plan_mix(
        load_table(spark, data_dir, "documents"),
        mixing.cycled_weights(SOURCE_WEIGHT_CYCLE),
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from an earlier document, and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        load_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        r"sha2(trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\x09-\x0D]', ' ')), 256) AS kept_sha256",
    )


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance from every other source and its 50 most overrepresented terms, per language."""
    return divergence.source_divergence(load_table(spark, data_dir, "documents"))
