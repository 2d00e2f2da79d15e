"""Measure how term distributions differ between the sources of a corpus, per language.

The first pass finds terms that meet a minimum document frequency and compiles them into a transducer. The second
streams all text through it to count terms per source. Terms are then identified by ordinal, which also breaks ties.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.tallies import count_by_key
from reelkin.llm.text_arrays import Texts, Words, count_pairs, factorize
from reelkin.llm.transducer import SHARD_BYTES, Transducer, Vocabulary, build_vocabulary
from reelkin.operators.skew import top_k
from reelkin.scratch import materialize, self_cleaning
from reelkin.session import get_task_count

GROUP_COLUMNS = ["lang", "source"]

# Shares are fixed-point integers (parts per billion), so sums are exact.
SCALE = 1_000_000_000


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect results.

    Transducers totalling at most ``broadcast_bytes`` are broadcast; otherwise term counts are shuffled to the shards.
    Each tile compares two blocks of about ``tile_sources`` sources on about ``tile_terms`` terms.
    """

    shard_bytes: int = SHARD_BYTES
    broadcast_bytes: int = 64 << 20
    tile_sources: int = 32
    tile_terms: int = 8192


@self_cleaning
def source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return two ranked lists of ``item`` and ``value`` for each (``lang``, ``source``) combination in the input.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary holds the
    terms found in at least ``min_documents`` of its documents. A term's share of a source or a whole language is
    1 + floor(SCALE * (count + smoothing) / sum of smoothed counts).

    * ``part`` 'pair' ranks every other source in the language by the L1 distance between their shares.
    * ``part`` 'term' ranks the source's ``top_terms`` terms whose shares most exceed the language's.

    ``rank`` starts at 1 in descending order of value, with ties broken by the item's UTF-8 order. A null text,
    language or source is treated as ''. A source with no terms still gets pair rows, with value 0 if the language's
    vocabulary is empty. Every row counts as a document, including duplicates, and texts are never truncated. Ids and
    all other columns are ignored regardless of name, and empty input gives an empty result.
    """
    docs = docs.selectExpr(
        *(
            f"coalesce(string({name}), '') AS {name}"
            for name in (*GROUP_COLUMNS, "text")
        )
    )
    doc_frequencies = count_by_key(
        docs.drop("source"), _document_counts, "lang string, term string"
    )
    frequent_terms = materialize(
        doc_frequencies.filter(F.col("n") >= min_documents), "lang", "term"
    )
    vocabulary = build_vocabulary(frequent_terms, sizes.shard_bytes)
    frequent_terms = materialize(
        frequent_terms.join(vocabulary.terms.hint("shuffle_hash"), "term")
    ).hint("shuffle_hash")
    counts = term_counts(docs, vocabulary, sizes.broadcast_bytes)
    counts = materialize(counts.join(frequent_terms, ["lang", "ordinal"], "left_semi"))

    zero_counts = docs.select(*GROUP_COLUMNS, F.lit(0).alias("n"))
    totals = (
        counts.drop("ordinal")
        .unionByName(zero_counts)
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("n").alias("total"))
    )
    groups = materialize(
        totals.join(frequent_terms.groupBy("lang").count(), "lang", "left").selectExpr(
            *GROUP_COLUMNS,
            "total",
            "coalesce(count, 0) AS terms",
            "sum(total) OVER (PARTITION BY lang) AS lang_total",
            "count(*) OVER (PARTITION BY lang) AS sources",
        )
    )
    pairs = _distances(counts, groups, smoothing, sizes).withColumn(
        "part", F.lit("pair")
    )
    terms = _top_overrepresented_terms(counts, groups, smoothing, top_terms).join(
        frequent_terms, ["lang", "ordinal"]
    )
    columns = [*GROUP_COLUMNS, "part", "item", "value", "rank"]
    return pairs.select(columns).union(
        terms.selectExpr("*", "'term' AS part", "term AS item").select(columns)
    )


def term_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_bytes: int = PartitionConfig.broadcast_bytes,
) -> DataFrame:
    """Count term occurrences (``n``) per ``lang``, ``source`` and ``ordinal``. Input columns must not contain nulls."""
    if vocabulary.nbytes > broadcast_bytes:
        return _count_terms_by_shard(docs, vocabulary)
    directory = vocabulary.directory
    shard_rows = vocabulary.shards.toArrow().to_pylist()
    transducers = docs.sparkSession.sparkContext.broadcast(
        [Transducer.of_shard(row) for row in shard_rows]
    )

    def count_terms(block: pa.RecordBatch) -> pa.Table:
        texts, terms = _tokenize(block["text"])
        term_idx, shards = directory.visits(texts.data, terms.starts, terms.ends)
        ordinals = np.empty(len(term_idx), np.int64)
        for transducer in transducers.value:
            shard_terms = term_idx[in_shard := shards == transducer.first_ordinal]
            ordinals[in_shard] = transducer.ordinals(
                texts.data, terms.starts[shard_terms], terms.ends[shard_terms]
            )
        in_vocabulary = ordinals >= 0
        return _group_counts(
            block, terms.owners[term_idx[in_vocabulary]], ordinals[in_vocabulary]
        )

    return count_by_key(docs, count_terms, "lang string, source string, ordinal bigint")


def _count_terms_by_shard(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count terms when the vocabulary is too large to broadcast. Shard keys are salted to bound each cogroup's size."""
    directory = vocabulary.directory
    rows_per_salt = 500_000

    def route_terms(block: pa.RecordBatch) -> pa.Table:
        texts, terms = _tokenize(block["text"])
        term_ids, unique_terms = factorize(texts.strings(terms.starts, terms.ends))
        counts = _group_counts(block, terms.owners, term_ids)
        words = Texts.of(
            term_col := unique_terms.take(counts["ordinal"].combine_chunks())
        )
        term_idx, shards = directory.visits(
            words.data, words.bounds[:-1], words.bounds[1:]
        )
        return (
            counts.set_column(2, "term", term_col)
            .take(term_idx)
            .add_column(0, "first_ordinal", [shards])
        )

    def look_up_ordinals(routed: pa.Table, shard: pa.Table) -> pa.Table:
        words = Texts.of(routed["term"].combine_chunks())
        ordinals = Transducer.of_shard(shard.to_pylist()[0]).ordinals(
            words.data, words.bounds[:-1], words.bounds[1:]
        )
        return (
            routed.select([*GROUP_COLUMNS, "n"])
            .add_column(2, "ordinal", [ordinals])
            .filter(ordinals >= 0)
        )

    routed = materialize(
        count_by_key(
            docs,
            route_terms,
            "first_ordinal bigint, lang string, source string, term string",
        )
    )
    salts = materialize(
        routed.groupBy("first_ordinal").agg(
            F.expr(f"ceil(count(*) / {rows_per_salt}) AS lots")
        )
    )
    routed = routed.join(salts, "first_ordinal").selectExpr(
        "* EXCEPT (lots)", "pmod(hash(source, term), lots) lot"
    )
    salts = salts.selectExpr("first_ordinal", "explode(sequence(0L, lots - 1)) AS lot")
    shards = vocabulary.shards.join(salts, "first_ordinal")
    cogrouped = routed.groupBy("first_ordinal", "lot").cogroup(
        shards.groupBy("first_ordinal", "lot")
    )
    return cogrouped.applyInArrow(
        look_up_ordinals, "lang string, source string, ordinal bigint, n bigint"
    )


def _tokenize(column: pa.Array) -> tuple[Texts, Words]:
    texts = Texts.of(pc.ascii_lower(column))
    return texts, texts.runs(
        (texts.data - np.uint8(ord("a")) < 26) | (texts.data >= 0x80)
    )


def _document_counts(block: pa.RecordBatch) -> pa.Table:
    texts, terms = _tokenize(block["text"])
    (term_ids, unique_terms), (lang_ids, unique_langs) = factorize(
        texts.strings(terms.starts, terms.ends)
    ), factorize(block["lang"])
    doc_idx, term_ids, _ = count_pairs(terms.owners, term_ids)
    lang_ids, term_ids, counts = count_pairs(lang_ids[doc_idx], term_ids)
    return pa.table(
        {
            "lang": unique_langs.take(lang_ids),
            "term": unique_terms.take(term_ids),
            "n": counts,
        }
    )


def _group_counts(
    block: pa.RecordBatch, doc_idx: np.ndarray, ordinals: np.ndarray
) -> pa.Table:
    """Count a block's term occurrences per (lang, source) group, keying each group by its first row index."""
    lang_ids, source_ids = (factorize(block[name])[0] for name in GROUP_COLUMNS)
    _, first_idx, group_ids = np.unique(
        lang_ids << 32 | source_ids, return_index=True, return_inverse=True
    )
    key_rows, ordinals, counts = count_pairs(first_idx[group_ids][doc_idx], ordinals)
    return pa.table(
        {name: block[name].take(key_rows) for name in GROUP_COLUMNS}
        | {"ordinal": ordinals, "n": counts}
    )


def _smoothed_share_sql(count_col: str, total_col: str, smoothing: int) -> str:
    return f"(1 + CAST({count_col} + {smoothing} AS decimal(20)) * {SCALE} DIV nullif({total_col} + {smoothing} * terms, 0))"


def _top_overrepresented_terms(
    counts: DataFrame, groups: DataFrame, smoothing: int, top_terms: int
) -> DataFrame:
    lang_counts = (
        counts.groupBy("lang", "ordinal")
        .agg(F.sum("n").alias("lang_n"))
        .hint("shuffle_hash")
    )
    excess_expr = f"{_smoothed_share_sql('n', 'total', smoothing)} - {_smoothed_share_sql('lang_n', 'lang_total', smoothing)} AS value"
    excess_df = (
        counts.join(lang_counts, ["lang", "ordinal"])
        .join(groups, GROUP_COLUMNS)
        .selectExpr(*GROUP_COLUMNS, "ordinal", excess_expr)
    )
    return top_k(
        excess_df.filter("value > 0"),
        GROUP_COLUMNS,
        [F.desc("value"), "ordinal"],
        top_terms,
    )


def _distances(
    counts: DataFrame, groups: DataFrame, smoothing: int, sizes: PartitionConfig
) -> DataFrame:
    """Rank each source's L1 distances to the others, summed over tiles of two source blocks and one vocabulary slice.

    Only nonzero counts are shuffled. Each tile also gets a sentinel row per source with its share for zero-count terms.
    """
    groups = groups.selectExpr(
        "*",
        f"ceil(sources / {sizes.tile_sources}) AS blocks",
        f"greatest(ceil(terms / {sizes.tile_terms}), 1) AS slices",
    )
    zero_counts = groups.selectExpr(
        "*", "-1L AS ordinal", "0L AS n", "explode(sequence(0L, slices - 1)) AS slice"
    )
    nonzero_counts = counts.join(groups, GROUP_COLUMNS).selectExpr(
        "*", "pmod(xxhash64(ordinal), slices) AS slice"
    )
    tiled_df = nonzero_counts.unionByName(zero_counts).selectExpr(
        *GROUP_COLUMNS,
        "slice",
        "ordinal",
        "terms",
        f"coalesce({_smoothed_share_sql('n', 'total', smoothing)}, 1) AS share",
        "pmod(xxhash64(source), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    tile_keys = ["lang", "slice", "low", "high"]
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return (
        tiled_df.selectExpr(
            "* EXCEPT (other)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .repartition(get_task_count(counts.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            _tile_distances, "lang string, source string, item string, value bigint"
        )
        .groupBy(*GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr("*", rank_expr)
    )


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial L1 distances. Slice 0 assumes all counts are zero; each slice corrects its own terms."""
    metadata = tile[:1].to_pylist()[0]
    rows, sources = factorize(tile["source"].combine_chunks())
    ordinals, columns = np.unique(tile["ordinal"], return_inverse=True)
    shares, blocks = np.zeros((len(sources), len(ordinals)), np.int64), np.empty(
        len(sources), np.int64
    )
    shares[rows, columns], blocks[rows] = tile["share"], tile["block"]
    shares = np.where(shares > 0, shares, shares[:, :1])
    weights = np.ones(len(ordinals), np.int64)
    weights[0] = (metadata["terms"] if metadata["slice"] == 0 else 0) - (
        len(ordinals) - 1
    )
    distances = np.stack(
        [np.abs(shares - source_shares) @ weights for source_shares in shares]
    )
    in_tile = (
        blocks[:, None] + blocks == metadata["low"] + metadata["high"]
    ) & ~np.eye(len(sources), dtype=bool)
    source, item = np.nonzero(in_tile)
    langs = pa.repeat(metadata["lang"], len(source))
    return pa.table(
        [langs, sources.take(source), sources.take(item), distances[in_tile]],
        [*GROUP_COLUMNS, "item", "value"],
    )
