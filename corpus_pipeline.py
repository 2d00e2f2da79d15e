"""From raw documents to token ids: drop the toxic ones and the near copies, cut repeated passages, mix, encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one, and all but the last preserve the schema. Stage outputs are
checkpointed as Parquet in the shared folder, so losing an executor recomputes at most the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import (
    mixing,
    near_dedup,
    queries,
    sentence_pieces,
    substring_dedup,
    toxicity,
)
from reelkin.llm.minhash import MinHash
from reelkin.scratch import IterationState, scratch_scope
from reelkin.session import build_session
from reelkin.sources.filesystem import require_absent


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a neural classifier trained on the labels in ``sf_dir``.

    Each row is scored on its full text, so duplicate rows get the same result. Texts with no words are kept.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id per cluster.

    Rows with a null id are dropped, rows sharing an id are deduplicated, and texts with no words are kept.
    """
    return near_dedup.drop_near_duplicates(docs, 0.8, MinHash(shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word span that occurs in an earlier document, and drop documents left with no words.

    Null texts and texts under 50 words are unchanged. ``n_chars`` is updated for modified texts.
    """
    return substring_dedup.without_repeated_passages(
        docs, window=50, length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights at the same total size.

    Null counts as a separate source, and texts with no words are excluded. Sampling is deterministic by id hash.
    """
    return mixing.mix_sources(docs, mixing.cycled_weights(queries.SOURCE_WEIGHT_CYCLE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each sampled document and flag whether its token ids decode back to the exact text.

    Null or empty texts produce no token ids. A document sampled twice is encoded twice.
    """
    return sentence_pieces.encode(
        docs, queries.load_piece_vocabulary(), and_decode=True
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage processes texts without truncation, breaks ties by id, and returns empty output for empty input.
    Extra columns pass through to the last stage, regardless of their names.
    """
    docs = queries.load_table(spark, sf_dir, "documents")
    checkpoint_state = IterationState()
    for _, stage in STAGES:
        docs = checkpoint_state.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    require_absent(spark, args.output)
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
