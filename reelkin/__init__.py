"""Item-to-item similarity over user ratings, and supporting jobs, on Apache Spark."""

from reelkin.operators.neighbours import neighbour_lists, similar_items
from reelkin.operators.ratings import current_ratings, valid_ratings
from reelkin.operators.similarity import item_similarities, similar_pairs
from reelkin.session import build_session, tune
from reelkin.thresholds import Thresholds

__all__ = [
    "Thresholds",
    "build_session",
    "current_ratings",
    "item_similarities",
    "neighbour_lists",
    "similar_items",
    "similar_pairs",
    "tune",
    "valid_ratings",
]
