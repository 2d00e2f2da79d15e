"""Detect license notices in documents with ordered signature rules, using only built-in Spark functions.

Texts are tokenized into words: runs of digits, letters a-z (A-Z are lowercased) and non-ASCII characters. A
signature is a regular expression over those words joined by single spaces, so punctuation, comment markers and line
breaks are ignored. It runs only on documents that contain all its keywords, which filters out most documents.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.corpus import deduplicate_by_key

# Signature kinds in ascending priority, mapped to the confidence that a matching text is under the license.
# A denial, such as "not licensed under the", names no license and only suppresses overlapping matches.
CONFIDENCE = {"family": 0.6, "title": 0.85, "wording": 0.95, "tag": 1.0, "denial": 0.0}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_RULES_SCHEMA = (
    "array<struct<number: int, label: string, keywords: array<string>, pattern: string,"
    " priority: int, confidence: double, pinned: boolean>>"
)


@dataclass(frozen=True)
class Signature:
    """A whole-word ``pattern`` that identifies a license. Matches of a ``pinned`` signature are never suppressed."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str
    pinned: bool = False

    @classmethod
    def of_phrase(cls, phrase: str, label: str) -> Signature:
        """Create a pinned signature from a phrase of plain lowercase words."""
        return cls(label, "family", tuple(phrase.split()), phrase, pinned=True)


def standard_signatures() -> list[Signature]:
    """Load the bundled rules for open-source, open-content and restrictive terms, in order of precedence."""
    lines = (
        resources.files(__package__)
        .joinpath("license_signatures.tsv")
        .read_text("utf-8")
        .splitlines()
    )
    rows = csv.DictReader(lines, delimiter="\t", quoting=csv.QUOTE_NONE)
    return [
        Signature(
            row["label"], row["kind"], tuple(row["keywords"].split()), row["pattern"]
        )
        for row in rows
    ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return ``n_words``, ``detections`` in text order, sorted ``labels`` and the highest ``score`` per ``doc_id``.

    A detection has half-open word offsets ``start`` and ``end``, ``label``, ``confidence`` and ``pinned``. A match
    is suppressed if it overlaps one of higher priority, or is contained in one of the same priority. For identical
    spans, the earlier signature takes precedence.

    Null and empty texts have no words, no detections and a score of 0; long texts are not truncated. Null and
    duplicate ids are handled by :func:`deduplicate_by_key`. Other columns are ignored, and empty input produces
    an empty result.
    """
    matches = _find_matches(
        _prefilter_by_keywords(
            deduplicate_by_key(docs),
            standard_signatures() if signatures is None else signatures,
        )
    )
    is_reported = (
        F.col("start").isNotNull()
        & (F.col("label") != "")
        & (F.col("pinned") | ~_is_suppressed())
    )
    detection = F.when(
        is_reported, F.struct("start", "end", "label", "confidence", "pinned")
    ).alias("detection")
    return (
        matches.select("doc_id", "n_words", detection)
        .groupBy("doc_id", "n_words")
        .agg(F.sort_array(F.collect_list("detection")).alias("detections"))
        .withColumn("labels", F.sort_array(F.array_distinct("detections.label")))
        .withColumn(
            "score", F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
        )
    )


def _prefilter_by_keywords(
    docs: DataFrame, signatures: Sequence[Signature]
) -> DataFrame:
    """Return one row per document and ``rule`` whose keywords all occur in it.

    ``line`` holds the space-joined words. A document with no candidate rules gets one row with a null rule.
    """
    rules = [
        vars(signature)
        | {"number": index, "pattern": f" (?:{signature.pattern})(?= )"}
        | {
            "priority": list(CONFIDENCE).index(signature.kind),
            "confidence": CONFIDENCE[signature.kind],
        }
        for index, signature in enumerate(signatures)
    ]
    all_keywords = F.split(
        F.lit(
            " ".join(sorted({word for rule in signatures for word in rule.keywords}))
        ),
        " ",
    )
    # The Kelvin sign is the only non-ASCII character that lowercases into a-z.
    lowercased = F.lower(
        F.replace(F.coalesce("text", F.lit("")), F.lit(_KELVIN_SIGN), F.lit("\ufffd"))
    )
    candidate_rules = F.filter(
        F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA),
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains("keywords", word)
        ),
    )
    line = F.when(
        F.size("rules") > 0,
        F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")),
    )
    return (
        docs.select(
            "doc_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "*",
            F.explode(F.array(F.array_intersect("words", all_keywords))).alias(
                "keywords"
            ),
        )
        .withColumn("rules", candidate_rules)
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            line.alias("line"),
            "rules",
        )
        .select("doc_id", "n_words", "line", F.explode_outer("rules").alias("rule"))
    )


def _find_matches(candidates: DataFrame) -> DataFrame:
    """Return one row per match with its ``start`` and ``end`` offsets, which are null if a rule has no match.

    A line alternates between gaps and matches, so the offsets are cumulative sums of their word counts.
    """

    def count_words(segments: Column) -> Column:
        return F.transform(
            segments,
            lambda segment: F.octet_length(segment)
            - F.octet_length(F.replace(segment, F.lit(" "))),
        )

    pattern = F.col("rule.pattern")
    gap_lengths = count_words(F.split("line", pattern)).alias("gap")
    match_lengths = count_words(F.regexp_extract_all("line", pattern, 0)).alias(
        "length"
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "number")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fields = [
        f"rule.{name}"
        for name in ("number", "label", "priority", "confidence", "pinned")
    ]
    return (
        candidates.select(
            "doc_id",
            "n_words",
            *fields,
            F.posexplode_outer(F.arrays_zip(gap_lengths, match_lengths)).alias(
                "turn", "run"
            ),
        )
        .repartition("doc_id")
        .withColumn(
            "end",
            F.when(
                F.expr("run.length > 0"),
                F.sum(F.expr("run.gap + run.length")).over(cumulative_window),
            ),
        )
        .withColumn("start", F.expr("end - run.length"))
    )


def _is_suppressed() -> Column:
    """Return whether a match is suppressed by another, using one forward and one backward pass per document."""
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    preceding_rows = Window.partitionBy("doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_matches = preceding_rows.orderBy(start, end.desc(), "number")
    later_matches = preceding_rows.orderBy(start.desc(), end, F.desc("number"))
    conditions_by_priority = [
        (F.max(F.when(priority == level, end)).over(earlier_matches) >= end)
        | (F.max(F.when(priority > level, end)).over(earlier_matches) > start)
        | (F.min(F.when(priority > level, start)).over(later_matches) < end)
        for level in range(len(CONFIDENCE))
    ]
    return F.coalesce(F.array(*conditions_by_priority)[priority], F.lit(False))
