"""Allow or block pages by URL: explicit rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

import csv
import string
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.corpus import blockwise_udf
from reelkin.llm.learning import Adam, sigmoid
from reelkin.llm.text_arrays import Texts, count_pairs, concat_ranges, span_hashes
from reelkin.scratch import materialize, self_cleaning

MAX_TRAINING_URLS = 20_000
GRAM_LENGTHS = (3, 4, 5)

_OUTPUT_COLUMNS = ["host", "path", "rule", "score", "verdict"]
_FEATURE_BITS = 18
_COMMON_SHARE = 0.1
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` ("allow" or "block") for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed n-grams. Host and path share weights, so fewer labels are needed.

    Negative weights apply only to the host, so a harmless path cannot lower a site's score.
    """

    weights: np.ndarray
    bias: float

    def scores(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the probability that each URL should be blocked."""
        rows, features, values, in_host = _extract_features(hosts, paths)
        values = values * (in_host | (self.weights[features] >= 0))
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(rows, self.weights[features] * values, len(hosts))
            )
        )


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def starter_labels(spark: SparkSession) -> DataFrame:
    """Load a small synthetic training set (``url``, ``blocked``) covering common categories of unwanted sites."""
    lines = (
        resources.files(__package__)
        .joinpath("labelled_urls.csv")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [
        {"url": row["url"], "blocked": row["verdict"] == "block"}
        for row in csv.DictReader(lines)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def train_url_model(
    labelled: DataFrame,
    max_rows: int = MAX_TRAINING_URLS,
    l2_penalty: float = 1e-4,
    steps: int = 400,
) -> UrlModel:
    """Fit the model to at most ``max_rows`` distinct (``url``, ``blocked``) rows, sampled by hash.

    N-grams that are frequent in both classes get zero weight. Otherwise they would absorb the bias, which determines
    the score of unfamiliar URLs. Rows with nulls are ignored. With no training rows, every URL scores 0.5.
    """
    valid = labelled.select("url", F.col("blocked").cast("double")).dropna().distinct()
    sample_df = valid.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_rows)
    sample = sample_df.withColumns(host_and_path(F.col("url"))).toArrow()
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    if not sample.num_rows:
        return UrlModel(weights, 0.0)
    blocked = sample["blocked"].to_numpy()
    rows, features, values, in_host = _extract_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    vocab, features = np.unique(features, return_inverse=True)
    doc_freqs = [
        np.bincount(features, mask[rows], len(vocab)) / max(mask.sum(), 1)
        for mask in (blocked, 1 - blocked)
    ]
    values = values * (np.minimum(*doc_freqs) < _COMMON_SHARE)[features]
    params = {"weights": np.zeros(len(vocab)), "bias": np.zeros(1)}
    optimizer = Adam(params, dict.fromkeys(params, 0.1))
    for _ in range(steps):
        masked_values = values * (in_host | (params["weights"][features] >= 0))
        logits = params["bias"] + np.bincount(
            rows, params["weights"][features] * masked_values, len(blocked)
        )
        errors = (sigmoid(logits) - blocked) / len(blocked)
        gradients = (
            np.bincount(features, errors[rows] * masked_values, len(vocab))
            + l2_penalty * params["weights"]
        )
        optimizer.step({"weights": gradients, "bias": errors.sum(keepdims=True)})
    weights[vocab] = params["weights"]
    return UrlModel(weights, float(params["bias"][0]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` if any, the model's ``score`` and the ``verdict``.

    Rules take precedence over the model. A short list of rules needs no shuffle, and ties in length go to the first
    rule. Pass large blocklists as a DataFrame with the fields of :class:`UrlRule`; ties then go to "block".

    Null, empty and malformed ``url`` values are scored as an empty host and path. Long URLs are not truncated.
    All rows are returned, including duplicates, and empty input gives empty output. Existing columns with the same
    names as the output columns are overwritten, and all others pass through.
    """
    parsed = pages.select(
        F.struct(pages.drop(*_OUTPUT_COLUMNS)["*"]).alias("page"), "url"
    )
    parsed = parsed.withColumns(host_and_path(F.col("url")))
    if isinstance(rules, DataFrame):
        with_rule = parsed.join(
            _longest_match_in_table(parsed.select("host", "path"), rules),
            ["host", "path"],
            "left",
        )
    else:
        with_rule = parsed.withColumn("longest", _longest_match_in_list(rules))
    # The full URL is passed only to size the blocks.
    score = blockwise_udf(
        lambda _, hosts, paths: model.scores(hosts, paths), "double", 1 << 17
    )("url", "host", "path")
    verdict = F.coalesce(
        "longest.verdict",
        F.when(F.col("score") > block_threshold, "block").otherwise("allow"),
    )
    scored = with_rule.withColumns({"rule": F.col("longest.name"), "score": score})
    return scored.withColumn("verdict", verdict).select("page.*", *_OUTPUT_COLUMNS)


def _longest_match_in_list(rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


@self_cleaning
def _longest_match_in_table(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``longest`` matching rule for each ``host`` and ``path`` that has a match.

    Joins on host suffix to find the path prefix lengths that have rules, then on the path truncated to each length.
    This avoids joining a page to every rule for its host, of which there may be millions.
    """
    rules = rules.selectExpr(
        "host AS suffix", "coalesce(path, '') AS prefix", "verdict"
    ).dropna()
    prefix_lengths = materialize(
        rules.selectExpr("suffix", "length(prefix) AS length").distinct()
    )
    max_depth = (
        prefix_lengths.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    return (
        places.selectExpr("host", "path", f"explode({suffixes}) AS suffix")
        .join(prefix_lengths, "suffix")
        .withColumn("prefix", F.expr("left(path, length)"))
        .join(rules, ["suffix", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.expr(
                "max(struct(length(suffix || prefix), verdict, suffix || prefix AS name)) AS longest"
            )
        )
    )


def _extract_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row, feature index, value and in-host flag of each distinct n-gram, L2-normalized per field."""
    field_features = []
    for field in (hosts, paths):
        # Treat punctuation as a word separator and map all numbers to the same token.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(field), r"[^\pL\pN]+", " "
        )
        normalized = pc.replace_substring_regex(normalized, r"[0-9]+", "0")
        texts = Texts.of(
            pc.binary_join_element_wise("", pc.utf8_trim(normalized, " "), "", " ")
        )
        starts, ends = np.hstack(
            [_ngram_spans(texts, length) for length in GRAM_LENGTHS]
        )
        hashed = span_hashes(texts.data, starts, ends) >> np.uint64(64 - _FEATURE_BITS)
        rows, features, _ = count_pairs(texts.rows_at(starts), hashed.view(np.int64))
        field_features.append(
            (
                rows,
                features,
                np.bincount(rows)[rows] ** -0.5,
                np.full(len(rows), not field_features),
            )
        )
    return tuple(map(np.concatenate, zip(*field_features)))


def _ngram_spans(texts: Texts, length: int) -> np.ndarray:
    """Return start and end offsets of n-grams within space-padded words. Cross-word n-grams would overfit to sites."""
    starts = concat_ranges(
        texts.bounds[:-1], np.maximum(np.diff(texts.bounds) - length + 1, 0)
    )
    space_counts = np.cumsum(texts.data == ord(" "))
    starts = starts[space_counts[starts] == space_counts[starts + length - 2]]
    return np.array([starts, starts + length])
