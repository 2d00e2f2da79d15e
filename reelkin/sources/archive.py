"""Sources whose raw text files are archived in tables, one row per line."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelkin.scratch import new_scratch_path
from reelkin.sources.tables import read_table
from reelkin.sources.text_files import (
    COLON,
    TAB,
    FileFormat,
    parse_catalog_lines,
    parse_rating_lines,
)


@dataclass(frozen=True)
class Archive:
    """A source's raw rating and catalog tables, which can be parsed directly or exported for file-based jobs."""

    rating_table: str
    catalog_table: str
    file_format: FileFormat

    def rating_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and parse all archived rating lines."""
        lines_df = read_table(spark, data_dir, self.rating_table)
        return parse_rating_lines(lines_df, self.file_format.rating_delimiter)

    def catalog_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and parse all archived catalog lines."""
        return parse_catalog_lines(
            read_table(spark, data_dir, self.catalog_table), self.file_format
        )

    def unpack_ratings(self, spark: SparkSession, data_dir: str) -> str:
        """Write the raw rating lines as text files to a new scratch directory and return its path."""
        path = new_scratch_path(spark, self.rating_table)
        read_table(spark, data_dir, self.rating_table).select("line").write.text(path)
        return path

    def unpack_catalog(self, spark: SparkSession, data_dir: str) -> str:
        """Write the raw catalog bytes to a new scratch directory in global line order and return its path."""
        path = new_scratch_path(spark, self.catalog_table)
        lines_df = read_table(spark, data_dir, self.catalog_table).orderBy("line_no")
        lines_df.selectExpr("CAST(line AS string)").write.text(path)
        return path


# Archived lines are already split, so a carriage return is data rather than a line terminator.
COLON_ARCHIVE = Archive("rating_lines", "movie_lines", replace(COLON, line_end="\n"))
TAB_ARCHIVE = Archive(
    "rating_tab_lines", "movie_pipe_lines", replace(TAB, line_end="\n")
)
