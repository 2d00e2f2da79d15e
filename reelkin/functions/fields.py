"""Parse the fields of delimited lines into typed values. Invalid fields parse to null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's casts alone would also accept ' 7', '7.0', 'nan', 'inf' and '4d'.
ID_PATTERN = r"\A([+-]?[0-9]+)\z"
RATING_PATTERN = r"\A\s*([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity))\s*\z"
NON_FINITE_PATTERN = r"\A\s*[+-]?(?:NaN|Infinity)\s*\z"
SECONDS_PATTERN = r"\A([0-9]{1,10})\z"


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line from left to right on a literal delimiter. Quotes are treated as ordinary characters."""
    return F.split(line, re.escape(delimiter))


def has_fields(fields: Column, min_count: int) -> Column:
    """Check that there are at least ``min_count`` fields, ignoring trailing empty ones."""
    return F.array_join(F.slice(fields, min_count, F.size(fields)), "") != ""


def parse_id(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Whitespace is not allowed."""
    return F.regexp_extract(field, ID_PATTERN, 1).try_cast("bigint")


def parse_rating(field: Column) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity``, with optional sign and padding. The range is not validated."""
    return F.regexp_extract(field, RATING_PATTERN, 1).try_cast("double")


def is_non_finite_literal(field: Column) -> Column:
    """Check whether the field is a ``NaN`` or ``Infinity`` literal."""
    return field.rlike(NON_FINITE_PATTERN)


def parse_time(field: Column) -> Column:
    """Parse up to ten digits of epoch seconds as a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    seconds = F.regexp_extract(field, SECONDS_PATTERN, 1).try_cast("bigint")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )
