"""What the corpus operators share on the DataFrame side."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.text_arrays import BLOCK_BYTES, row_ranges
from reelkin.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(frame: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per ``key``. Rows without one are left out, and of rows that share one only the greatest counts.

    Only the key column is read to look for repeats, and only their rows are compared.
    """
    frame = frame.filter(F.col(key).isNotNull())
    repeats = (
        frame.groupBy(key)
        .agg((F.count("*") > 1).alias("repeats"))
        .filter("repeats")
        .select(key)
    )
    if repeats.isEmpty():
        return frame
    repeats = materialize(repeats)
    unordered = [
        name for name, kind in frame.dtypes if "map<" in kind or "variant" in kind
    ]
    row = F.max_by(
        F.struct("*"),
        F.struct("*").dropFields(*unordered) if unordered else F.struct("*"),
    )
    greatest = frame.join(repeats, key, "left_semi").groupBy(key).agg(row.alias("row"))
    return frame.join(repeats, key, "left_anti").unionByName(greatest.select("row.*"))


def hint_shuffle_join(findings: DataFrame) -> DataFrame:
    """Mark a narrow table that grows with the corpus for a join by ``doc_id``.

    It is never broadcast, so the plan is the same at every size, and the texts that it meets are not sorted.
    """
    return findings.hint("shuffle_hash")


def join_by_doc_id(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the columns of ``findings``, which has at most one row per ``doc_id``, in place of any namesakes."""
    return docs.drop(*findings.drop("doc_id").columns).join(
        hint_shuffle_join(findings), "doc_id", "left"
    )


def blockwise_udf(
    function: Callable[..., pa.Array], result_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on a few rows at a time, by the size of the texts in its first column."""

    @F.arrow_udf(result_type)
    def on_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in row_ranges(columns[0], block_bytes):
                yield function(*(column[rows] for column in columns))

    return on_blocks


def with_struct_fields(frame: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct that a UDF computes, in place of any namesakes.

    They are unpacked by a generator. A later filter on them would otherwise be pushed down with a copy of the UDF.
    """
    fields = frame.select(result).schema[0].dataType.names
    return frame.select(frame.drop(*fields)["*"], F.inline(F.array(result)))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the documents that have a label, or of ``max_rows`` of them by hash of id.

    Labels other than 0 and 1 are ignored, as are those of other documents. One labelled both ways counts as 1.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(
        "label IN (0, 1)"
    )
    usable = usable.join(
        hint_shuffle_join(docs.select("doc_id")), "doc_id", "left_semi"
    )
    chosen = (
        usable.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    rows = docs.select("doc_id", "text").join(
        F.broadcast(chosen.limit(max_rows)), "doc_id"
    )
    return rows.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
