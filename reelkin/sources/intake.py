"""Text ingestion for file-based jobs: parse once, quarantine invalid lines and return the valid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.scratch import materialize
from reelkin.sources import text_files
from reelkin.sources.text_files import COLON, FileFormat


@dataclass(frozen=True)
class Intake:
    """Reads a job's input files.

    Invalid lines are appended, with a rejection reason and timestamp, to the ``ratings`` or ``catalog``
    table under ``quarantine_path``. If ``strict``, a non-integer ID instead fails the job with a
    :class:`~reelkin.sources.text_files.MalformedInputError`.
    """

    quarantine_path: str
    file_format: FileFormat = COLON
    strict: bool = False

    def ratings(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the valid, typed ratings from a file or directory."""
        parsed_df = text_files.scan_rating_files(spark, path, self.file_format)
        return text_files.get_valid_ratings(self._screened(parsed_df, "ratings"))

    def titles(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the latest title for each movie from a catalog file."""
        parsed_df = text_files.scan_catalog_files(spark, path, self.file_format)
        return text_files.get_latest_titles(self._screened(parsed_df, "catalog"))

    def _screened(self, parsed_df: DataFrame, table_name: str) -> DataFrame:
        parsed_df = materialize(
            parsed_df.drop("fields").withColumn(
                "line", F.expr("if(reason IS NULL, NULL, line)")
            )
        )
        if self.strict:
            text_files.require_integer_ids(parsed_df)
        rejected_df = text_files.get_rejected_lines(parsed_df).withColumn(
            "quarantined_at", F.current_timestamp()
        )
        rejected_df.write.mode("append").parquet(f"{self.quarantine_path}/{table_name}")
        return parsed_df
