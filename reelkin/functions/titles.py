"""Column expressions for catalog titles and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder title for movies missing from the catalog.
UNKNOWN_TITLE = "Unknown"

# Ignored when matching titles because catalogs position them inconsistently.
ARTICLES = ("the", "a")


def title_or_unknown(title: str, default: str = UNKNOWN_TITLE) -> Column:
    """Replace null titles with ``default``. Empty titles are unchanged."""
    return F.coalesce(title, F.lit(default))


def on_one_line(title: str) -> Column:
    """Replace tabs and line breaks with spaces so the title is safe for TSV output."""
    return F.translate(title, "\t\r\n", "   ")


def match_key(title: str) -> Column:
    """Normalize a title for matching: lowercase alphanumeric tokens, without articles, joined by single spaces."""
    words = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}0-9]+"), 0)
    return F.array_join(F.filter(words, lambda word: ~word.isin(*ARTICLES)), " ")


def genre_list(genres: str) -> Column:
    """Split a ``|``-delimited string into sorted, distinct, non-empty genres. Null yields an empty array."""
    return F.expr(
        f"sort_array(array_distinct(array_remove(split(coalesce({genres}, ''), '[|]'), '')))"
    )
