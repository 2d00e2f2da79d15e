"""Read and write neighbour lists as headerless, unquoted, tab-separated UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.titles import on_one_line
from reelkin.operators.neighbours import cluster_neighbours
from reelkin.sources import filesystem
from reelkin.thresholds import SCORE_DECIMALS

# Default number of output files.
FILE_COUNT = 10


def format_neighbour_line() -> Column:
    """Format a row as tab-separated text: both titles, the score to exactly four decimals and the co-rating count."""
    score = F.col("score").cast(f"decimal({SCORE_DECIMALS + 1}, {SCORE_DECIMALS})")
    return F.concat_ws(
        "\t", on_one_line("title_a"), on_one_line("title_b"), score, "co_ratings"
    )


def write_neighbours(
    neighbours_df: DataFrame, path: str, num_files: int = FILE_COUNT
) -> None:
    """Write at most ``num_files`` sorted files to a new directory, keeping each title's list in a single file."""
    _write_lines(
        cluster_neighbours(neighbours_df, num_files).select(format_neighbour_line()),
        path,
    )


def write_merged(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a single file in ``line_pos`` order. A failure leaves any existing file intact.

    A single task writes the file, which is acceptable for neighbour lists with a few lines per title.
    That task also does the final sort, because merging partitions on a cluster may not preserve their order.
    """
    spark = lines_df.sparkSession
    with filesystem.draft_beside(spark, path) as staging_dir:
        _write_lines(
            lines_df.repartition(1).sortWithinPartitions("line_pos").select("line"),
            staging_dir,
        )
        (part_file,) = filesystem.list_names(spark, staging_dir)
        filesystem.publish_over(spark, f"{staging_dir}/{part_file}", path)


def read_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """Read published files into typed columns: ``title_a``, ``title_b``, ``score`` and ``co_ratings``."""
    return (
        spark.read.text(path)
        .select(F.split("value", "\t").alias("fields"))
        .selectExpr(
            "fields[0] AS title_a",
            "fields[1] AS title_b",
            "double(fields[2]) AS score",
            "bigint(fields[3]) AS co_ratings",
        )
    )


def _write_lines(lines_df: DataFrame, path: str) -> None:
    # Override any session-level maxRecordsPerFile, which would split a list or the merged export across files.
    lines_df.write.option("maxRecordsPerFile", 0).text(path)
