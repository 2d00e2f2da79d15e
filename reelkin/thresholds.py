"""Thresholds that determine which movie pairs are similar and which of those are published."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults: a pair must exceed the first two thresholds to be similar, and reach MIN_SUPPORT to be published.
SUPPORT_THRESHOLD = 10
SCORE_THRESHOLD = 0.95
SCORE_DECIMALS = 4
LIST_LENGTH = 10
MIN_SUPPORT = 50

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
MIN_LIKED_RATING = 4.0


@dataclass(frozen=True)
class Thresholds:
    """Similarity and publishing thresholds for a run.

    A pair is *similar* if it has more than ``support_above`` co-ratings and an unrounded cosine similarity
    above ``score_above``. Each neighbour list keeps its top ``list_length`` similar pairs. Of those, pairs with
    at least ``min_support`` co-ratings and a score of at least ``min_score`` (if set) are *published*.
    """

    support_above: int = SUPPORT_THRESHOLD
    score_above: float = SCORE_THRESHOLD
    list_length: int = LIST_LENGTH
    min_support: int = MIN_SUPPORT
    min_score: float | None = None

    def __post_init__(self) -> None:
        if self.support_above < 0 or self.min_support < 0:
            raise ValueError("a support threshold cannot be negative")
        if self.list_length < 1:
            raise ValueError("a list needs room for at least one neighbour")
        if not -1 <= self.score_above <= 1:
            raise ValueError("score_above is a cosine and has to lie between -1 and 1")


DEFAULT_THRESHOLDS = Thresholds()
