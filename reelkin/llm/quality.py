"""Score document quality with two rule-based filters and gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.boosting import GradientBoosting, Forest
from reelkin.llm.corpus import blockwise_udf, labelled_sample, with_struct_fields
from reelkin.llm.text_arrays import (
    Texts,
    Words,
    is_group_start,
    count_pairs,
    factorize,
    window_numbers,
)

MAX_TRAINING_DOCUMENTS = 10_000
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints on the score: -1 non-increasing, 1 non-decreasing, 0 unconstrained.
FEATURES = {
    "words": 1,
    "characters per word": 0,
    "words per line": 0,
    "symbols per character": -1,
    "capitals per character": -1,
    "digits per character": 0,
    "exclamations per word": -1,
    "share of repeated lines": -1,
    "share of words in repeated windows": -1,
    "share of words that echo the one before": -1,
}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_DOCUMENTS,
    boosting: GradientBoosting = GradientBoosting(),
) -> Forest:
    """Train on the binary ``quality`` labels of up to ``max_rows`` documents, collecting features rather than text.

    If there are no usable labels, the model scores every document 0.5.
    """

    def extract_features(column: pa.Array) -> pa.Array:
        _, features = compute_text_statistics(column)
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * len(FEATURES), features.ravel()
        )

    features = blockwise_udf(extract_features, "array<double>")("text").alias(
        "features"
    )
    sample = labelled_sample(docs, labels, "quality", max_rows).select(
        "doc_id", "label", features
    )
    sample = sample.toArrow().sort_by("doc_id")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return boosting.fit(
        feature_matrix, sample["label"].to_numpy(), list(FEATURES.values())
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``COUNTS`` columns, the model ``score``, ``base_failed`` and ``kept`` for each ``text``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are in repeated n-grams. It is kept if it passes both rules and scores at least ``min_score``.

    Null and empty texts get zero counts and fail; long texts are not truncated. All rows are returned, including
    those with null or duplicate ids, and empty input gives empty output. Existing columns with the same names as
    the output columns are overwritten, and all others pass through.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        counts, features = compute_text_statistics(column)
        return pa.StructArray.from_arrays(
            [*counts.values(), model.probabilities(features)], [*counts, "score"]
        )

    metrics = blockwise_udf(
        score_batch, ", ".join(f"{name} bigint" for name in COUNTS) + ", score double"
    )("text")
    base_failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return (
        with_struct_fields(docs, metrics)
        .withColumn("base_failed", F.expr(base_failed_expr))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def compute_text_statistics(
    column: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNTS`` arrays and a ``FEATURES`` matrix with one row per text.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by a trigram that occurs more than once in the text. Lines and
    words are compared byte for byte, not by hash.
    """
    texts = Texts.of(column)
    data, words = texts.data, texts.words()
    word_rows = words.owners
    word_ids, _ = factorize(
        word_rows << 32 | factorize(texts.strings(words.starts, words.ends))[0]
    )

    def count_per_text(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows[word_mask], minlength=len(column))

    word_bytes = np.bincount(word_rows, words.ends - words.starts, len(column)).astype(
        np.int64
    )
    line_counts, duplicate_line_counts = _line_counts(texts, words)
    counts = {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(data & 0xC0 == 0x80),
        "n_symbols": sum(texts.count(data == symbol) for symbol in SYMBOLS),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": count_per_text(_in_repeated_window(word_ids, words)),
    }
    n_words, n_chars, n_lines = (
        np.maximum(count, 1)
        for count in (words.counts, counts["word_chars"], line_counts)
    )
    features = {
        "words": words.counts,
        "characters per word": counts["word_chars"] / n_words,
        "words per line": words.counts / n_lines,
        "symbols per character": counts["n_symbols"] / n_chars,
        "capitals per character": texts.count((data >= ord("A")) & (data <= ord("Z")))
        / n_chars,
        "digits per character": texts.count((data >= ord("0")) & (data <= ord("9")))
        / n_chars,
        "exclamations per word": texts.count(data == ord("!")) / n_words,
        "share of repeated lines": duplicate_line_counts / n_lines,
        "share of words in repeated windows": counts["n_repeat_words"] / n_words,
        "share of words that echo the one before": count_per_text(
            ~is_group_start(word_ids)
        )
        / n_words,
    }
    return counts, np.column_stack([features[name] for name in FEATURES])


def _in_repeated_window(word_ids: np.ndarray, words: Words) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram. ``word_ids`` must not be shared across texts."""
    starts, _ = words.windows(REPEAT_WINDOW)
    window_ids = window_numbers(word_ids, REPEAT_WINDOW)[starts]
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _line_counts(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([texts.bounds[1:], newlines]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    line_rows = texts.rows_at(starts)
    n_texts = len(texts.bounds) - 1
    distinct_line_rows, _, _ = count_pairs(
        line_rows, factorize(texts.strings(starts, ends))[0]
    )
    line_counts = np.bincount(line_rows, minlength=n_texts)
    return line_counts, line_counts - np.bincount(distinct_line_rows, minlength=n_texts)
