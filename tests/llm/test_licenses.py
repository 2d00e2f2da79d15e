"""Tests for license signature matching and overlap resolution. All license notices are synthetic test data."""

import random
import re
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.licenses import (
    CONFIDENCE,
    Signature,
    scan_licenses,
    standard_signatures,
)
from tests.llm.made_up import make_corpus, with_edge_case_ids

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License,\n * Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "Affero GPL v3": ["agpl-3"],
    "See the GNU General Public License for details": ["gpl"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "a Creative Commons Attribution-ShareAlike license": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Dual: BSD 3-Clause or MPL 2.0. All rights reserved.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "mpl-2",
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "This is not licensed under the GPL v3, but under the ISC license": ["isc"],
    "Er kam mit dem Zug. The Apache helicopter has a license plate.": [],
    "": [],
    None: [],
}


def test_labels_notices_with_edge_case_ids_and_columns(spark):
    result = scan_licenses(with_edge_case_ids(make_corpus(spark, list(NOTICES))))
    rows = result.orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_signature_patterns_contain_their_keywords():
    signatures = standard_signatures()
    assert len({signature.pattern for signature in signatures}) == len(signatures) > 200
    for signature in signatures:
        assert signature.kind in CONFIDENCE and signature.keywords
        re.compile(signature.pattern)
        assert set(signature.keywords) <= set(
            re.findall(r"\w+", signature.pattern)
        ), signature


def make_notices(signature):
    notices = []

    @settings(max_examples=25, derandomize=True, deadline=None)
    @given(
        st.from_regex(
            signature.pattern,
            fullmatch=True,
            alphabet=sorted({*signature.pattern.lower(), *"ab01 "}),
        )
    )
    def note(notice):
        notices.append(notice)

    note()
    return [notice for notice in notices if re.fullmatch(r"\w+( \w+)*", notice)]


def test_every_signature_matches_notices_generated_from_its_pattern(spark):
    signatures = [
        replace(signature, label=str(n), pinned=True)
        for n, signature in enumerate(standard_signatures())
    ]
    samples = [
        (signature.label, notice)
        for signature in signatures
        for notice in make_notices(signature)
    ]
    assert len(dict(samples)) == len(signatures)
    rows = (
        scan_licenses(make_corpus(spark, [notice for _, notice in samples]), signatures)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        notice
        for (label, notice), row in zip(samples, rows, strict=True)
        if label not in row.labels
    ] == []


def test_overlap_suppression_matches_brute_force(spark):
    rng = random.Random(0)
    kinds = list(CONFIDENCE)[:3]
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    signatures = [
        Signature(str(n), rng.choice(kinds), (phrase[0],), phrase)
        for n, phrase in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(1, 40))) for _ in range(80)]
    rows = (
        scan_licenses(make_corpus(spark, texts), signatures).orderBy("doc_id").collect()
    )
    for text, row in zip(texts, rows, strict=True):
        matches = [
            (
                match.start() // 2,
                match.end() // 2 + 1,
                kinds.index(signature.kind),
                index,
            )
            for index, signature in enumerate(signatures)
            for match in re.finditer(signature.pattern, text)
        ]
        unsuppressed = [
            match
            for match in matches
            if not any(match_takes_precedence(other, match) for other in matches)
        ]
        assert [detection[:3] for detection in row.detections] == sorted(
            (start, end, str(n)) for start, end, _, n in unsuppressed
        )


def match_takes_precedence(match, other):
    (start, end, priority, index), (
        other_start,
        other_end,
        other_priority,
        other_index,
    ) = (match, other)
    if priority != other_priority:
        return priority > other_priority and start < other_end and other_start < end
    if (start, end) == (other_start, other_end):
        return index < other_index
    return start <= other_start and other_end <= end


def test_pinned_phrase_is_not_suppressed_by_enclosing_matches_in_long_text(spark):
    signatures = [*standard_signatures(), Signature.of_phrase("cc by nc", "phrase")]
    [row] = scan_licenses(
        make_corpus(spark, ["CC BY-NC-SA, " * 20_000]), signatures
    ).collect()
    assert (row.n_words, row.labels, len(row.detections)) == (
        80_000,
        ["cc-by-nc-sa", "phrase"],
        40_000,
    )
    assert row.detections[-1][:2] == (79_996, 80_000)
