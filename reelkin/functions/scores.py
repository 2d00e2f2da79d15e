"""Similarity scores computed from aggregated sums and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.thresholds import MAX_RATING, MIN_RATING

# Variance this small relative to the mean square is floating-point error from a constant series.
_VARIANCE_TOLERANCE = 1e-13


def is_finite(value: str) -> Column:
    """Check that ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.expr(f"abs({value}) < double('Infinity')")


def round_to_decimals(value: str, decimals: int) -> Column:
    """Round ``value`` to ``decimals`` places so that floating-point summation order does not affect comparisons."""
    return F.expr(f"rint(({value}) * 1e{decimals}) / 1e{decimals}")


def exceeds(value: str, threshold: float) -> Column:
    """Check that ``value`` is finite and above ``threshold`` when rounded to nine decimal places."""
    return is_finite(value) & (round_to_decimals(value, 9) > threshold)


def cosine(
    sum_xy: str = "sum_xy", sum_xx: str = "sum_xx", sum_yy: str = "sum_yy"
) -> Column:
    """Compute cosine similarity as ``sum_xy / (sqrt(sum_xx) * sqrt(sum_yy))``, or 0 if the denominator is 0."""
    return F.expr(
        f"coalesce(try_divide({sum_xy}, sqrt({sum_xx}) * sqrt({sum_yy})), 0D)"
    )


def pearson(
    count: str, sum_x: str, sum_y: str, sum_xx: str, sum_yy: str, sum_xy: str
) -> Column:
    """Compute the Pearson correlation of two series from their sums, or null if either series is constant."""
    scaled_var_x = f"({count} * {sum_xx} - {sum_x} * {sum_x})"
    scaled_var_y = f"({count} * {sum_yy} - {sum_y} * {sum_y})"
    has_variance = f"{scaled_var_x} > {_VARIANCE_TOLERANCE} * {count} * {sum_xx} AND {scaled_var_y} > {_VARIANCE_TOLERANCE} * {count} * {sum_yy}"
    correlation = f"({count} * {sum_xy} - {sum_x} * {sum_y}) / (sqrt({scaled_var_x}) * sqrt({scaled_var_y}))"
    return F.expr(f"CASE WHEN {has_variance} THEN {correlation} END")


def log_likelihood_ratio(
    overlap: str, size_a: str, size_b: str, population: int
) -> Column:
    """Compute Dunning's log-likelihood ratio (G-squared) for two sets sharing ``overlap`` members of a population."""
    complement_a = f"({population} - {size_a})"
    complement_b = f"({population} - {size_b})"
    contingency_cells = [
        (overlap, size_a, size_b),
        (f"({size_a} - {overlap})", size_a, complement_b),
        (f"({size_b} - {overlap})", complement_a, size_b),
        (f"({complement_a} - {size_b} + {overlap})", complement_a, complement_b),
    ]
    terms = (
        f"if({observed} > 0, {observed} * ln({observed} / (double({row_total}) * {column_total} / {population})), 0)"
        for observed, row_total, column_total in contingency_cells
    )
    return F.expr(f"2 * ({' + '.join(terms)})")


def clip_to_rating_scale(value: str) -> Column:
    """Clip ``value`` to ``[MIN_RATING, MAX_RATING]``, preserving nulls."""
    clipped = f"least(greatest({value}, {MIN_RATING}D), {MAX_RATING}D)"
    return F.expr(f"CASE WHEN ({value}) IS NOT NULL THEN {clipped} END")
