"""Typed tables in a data directory, each stored as a Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RATING_LINES = "line_no bigint, file_name string, line string"
_CATALOG_LINES = "line_no bigint, line binary"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, loaded_on date",
    "movies": "entry_no bigint, movie_id bigint, title string, genres string, loaded_on date",
    "rating_removals": "removal_id bigint, user_id bigint, movie_id bigint, removed_at timestamp_ntz",
    "rating_lines": _RATING_LINES,
    "rating_tab_lines": _RATING_LINES,
    "movie_lines": _CATALOG_LINES,
    "movie_pipe_lines": _CATALOG_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
