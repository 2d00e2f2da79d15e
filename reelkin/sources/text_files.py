"""Read ratings and catalogs from headerless, unquoted, delimited text files.

Scanning keeps every line and tags invalid ones with a rejection ``reason``, so a job can account for all
of its input: ``short`` (too few fields), ``bad_id`` (an ID is not a 64-bit integer) or ``bad_rating``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.fields import (
    has_fields,
    parse_id,
    parse_rating,
    parse_time,
    split_fields,
)

SHORT = "short"
BAD_ID = "bad_id"
BAD_RATING = "bad_rating"


@dataclass(frozen=True)
class FileFormat:
    """Delimiters and encoding of a source's files. If ``line_end`` is unset, LF, CR and CRLF all end a line."""

    name: str
    rating_delimiter: str
    catalog_delimiter: str
    catalog_encoding: str = "ISO-8859-1"
    line_end: str | None = None


# Rating fields are user ID, movie ID, rating and epoch seconds; catalog lines start with movie ID and title.
COLON = FileFormat("colon", rating_delimiter="::", catalog_delimiter="::")
TAB = FileFormat("tab", rating_delimiter="\t", catalog_delimiter="|")
FILE_FORMATS = {COLON.name: COLON, TAB.name: TAB}


class MalformedInputError(ValueError):
    """Raised in strict mode when a line has a non-integer ID."""


def parse_rating_lines(lines: DataFrame, delimiter: str) -> DataFrame:
    """Parse each ``line`` into ``fields`` and typed columns, with a rejection ``reason`` if it is invalid."""
    fields = F.col("fields")
    rating_struct = F.struct(
        parse_id(F.get(fields, 0)).alias("user_id"),
        parse_id(F.get(fields, 1)).alias("movie_id"),
        parse_rating(F.get(fields, 2)).alias("rating"),
        parse_time(F.get(fields, 3)).alias("rated_at"),
        fields,
    )
    # The generator ensures each line is parsed once. Spark would inline plain column expressions into every filter.
    parsed = lines.withColumn("fields", split_fields(F.col("line"), delimiter)).select(
        *lines.columns, F.inline(F.array(rating_struct))
    )
    reason = (
        F.when(~has_fields(fields, 3), SHORT)
        .when(F.expr("user_id IS NULL OR movie_id IS NULL"), BAD_ID)
        .when(F.isnull("rating"), BAD_RATING)
    )
    return parsed.withColumn("reason", reason)


def parse_catalog_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Decode each ``line`` and parse its ``movie_id`` and ``title``, with a rejection ``reason`` if it is invalid."""
    fields = F.col("fields")
    parsed = (
        lines.withColumn(
            "line", F.decode(F.col("line").cast("binary"), file_format.catalog_encoding)
        )
        .withColumn(
            "fields", split_fields(F.col("line"), file_format.catalog_delimiter)
        )
        .withColumns(
            {"movie_id": parse_id(F.get(fields, 0)), "title": F.get(fields, 1)}
        )
    )
    reason = F.when(~has_fields(fields, 2), SHORT).when(F.isnull("movie_id"), BAD_ID)
    return parsed.withColumn("reason", reason)


def parse_rating_text(text: DataFrame, file_format: FileFormat = COLON) -> DataFrame:
    """Parse ratings from a batch or streaming text source, recording each line's ``file_name``."""
    lines = text.selectExpr("_metadata.file_name", "value AS line")
    return parse_rating_lines(lines, file_format.rating_delimiter)


def scan_rating_files(
    spark: SparkSession, path: str, file_format: FileFormat = COLON
) -> DataFrame:
    """Read and parse every line of a rating file or directory."""
    return parse_rating_text(
        spark.read.text(path, lineSep=file_format.line_end), file_format
    )


def scan_catalog_files(
    spark: SparkSession, path: str, file_format: FileFormat = COLON
) -> DataFrame:
    """Read and parse every line of a catalog file or directory. Files in a directory are ordered by name.

    ``line_no`` sorts in file order regardless of how the files are split across tasks.
    """
    lines = spark.read.text(path, lineSep=file_format.line_end).selectExpr(
        "_metadata.file_name",
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS line_no",
        "value AS line",
    )
    return parse_catalog_lines(lines, file_format)


def get_valid_ratings(parsed: DataFrame) -> DataFrame:
    """Return the typed ratings from valid lines, including duplicates."""
    return parsed.filter("reason IS NULL").select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def get_latest_titles(parsed: DataFrame) -> DataFrame:
    """Return the ``title`` from the last valid line for each ``movie_id``."""
    return (
        parsed.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(F.expr("max_by(title, line_no) AS title"))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select("file_name", "line", "reason")


def require_integer_ids(parsed: DataFrame) -> None:
    """Raise if any line has enough fields but a non-integer ID, such as a header line."""
    invalid_row = get_rejected_lines(parsed).filter(F.col("reason") == BAD_ID).first()
    if invalid_row:
        raise MalformedInputError(
            f"non-integer id in {invalid_row.file_name}: {invalid_row.line!r}"
        )


def read_ratings(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = COLON,
    strict: bool = False,
) -> DataFrame:
    """Read ratings from a file or directory, skipping invalid lines. If ``strict``, raise on a non-integer ID."""
    parsed = scan_rating_files(spark, path, file_format)
    if strict:
        require_integer_ids(parsed)
    return get_valid_ratings(parsed)


def read_catalog(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = COLON,
    strict: bool = False,
) -> DataFrame:
    """Read one title per movie from a catalog, skipping invalid lines. If ``strict``, raise on a non-integer ID."""
    parsed = scan_catalog_files(spark, path, file_format)
    if strict:
        require_integer_ids(parsed)
    return get_latest_titles(parsed)
