"""Terms for pairwise sum aggregations that work on both Spark columns and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = Column | np.ndarray
Fields = Mapping[str, Values]

# Computes a numeric value from the fields of two entries. Nulls are not allowed.
Term = Callable[[Fields, Fields], Values | int]

# Predicate that filters pairs on their aggregated sums.
Condition = Callable[[Fields], Values]


class LazyFields(dict):
    """Mapping that loads each field on first access and caches it."""

    def __init__(self, fetch: Callable[[str], Values]) -> None:
        super().__init__()
        self._fetch = fetch

    def __missing__(self, name: str) -> Values:
        return self.setdefault(name, self._fetch(name))


def as_column(term: Term) -> Column:
    """Build a column expression by applying ``term`` to the struct columns ``a`` and ``b``."""
    return F.lit(term(F.col("a"), F.col("b")))


def once(a: Fields, b: Fields) -> int:
    """Return 1 for every pair, so that summing this term counts the pairs."""
    return 1


def product(field_a: str, field_b: str) -> Term:
    """Return a term that multiplies ``field_a`` of the first entry by ``field_b`` of the second."""
    return lambda a, b: a[field_a] * b[field_b]


def weighted(weight: Term, term: Term) -> Term:
    """Return a term that multiplies ``term`` by ``weight``."""
    return lambda a, b: weight(a, b) * term(a, b)


def least(x: Values, y: Values) -> Values:
    """Return the element-wise minimum, treating NaN as the largest value."""
    return F.least(x, y) if isinstance(x, Column) else np.fmin(x, y)


def finite_or(value: Values, fallback: Callable[[], Values]) -> Values:
    """Return ``value`` where it is finite and the result of ``fallback()`` elsewhere."""
    if isinstance(value, Column):
        return F.when(F.abs(value) < np.inf, value).otherwise(fallback())
    finite_mask = np.isfinite(value)
    return value if finite_mask.all() else np.where(finite_mask, value, fallback())
